"""Request workflows against their SQL statements, and their all-or-nothing outputs."""

import pytest

from tests.compare import assert_same, duckdb_over
from wardflow.plans import sql_text, workflows
from wardflow.sources.store import TableStore

JOBS = ["close_and_admit", "admit_with_fallback", "admit_by_natural_key", "register_and_book", "apply_appointment_updates"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_workflow_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    assert_same(getattr(workflows, name)(spark, path), duckdb_over(path), sql_text(name))


def test_register_and_book_keeps_pairs(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/register"
    result = workflows.register_and_book(spark, sf001, target=target)
    store = TableStore(spark, target)
    patients, appts = store.read("patients"), store.read("appointments")
    accepted = result.filter("accepted").count()
    assert patients.count() == accepted == appts.count()
    assert appts.join(patients, "patient_id", "left_anti").count() == 0


def test_close_and_admit_changes_only_accepted(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/close"
    result = workflows.close_and_admit(spark, sf001, target=target)
    store = TableStore(spark, target)
    assert store.read("admissions").count() == result.filter("accepted").count()
    rejected_ids = result.filter("not accepted").join(
        spark.read.parquet(f"{sf001}/closing_requests.parquet"), "request_id"
    ).select("appointment_id")
    accepted_ids = result.filter("accepted").join(
        spark.read.parquet(f"{sf001}/closing_requests.parquet"), "request_id"
    ).select("appointment_id")
    untouched = rejected_ids.join(accepted_ids, "appointment_id", "left_anti")
    before = spark.read.parquet(f"{sf001}/appointments.parquet").join(untouched, "appointment_id", "left_semi")
    after = store.read("appointments").join(untouched, "appointment_id", "left_semi")
    assert sorted(map(tuple, before.collect()), key=repr) == sorted(map(tuple, after.collect()), key=repr)


def test_updates_in_pieces_match_whole(spark, sf001, scratch_dir):
    from wardflow.sources.tables import Tables

    t = Tables(spark, sf001)
    appts, updates = t["appointments"], t["appointment_updates"]
    good, _ = workflows.valid_changes(updates, appts)
    whole = workflows.merge_latest_status(appts, workflows.latest_changes(good))
    first = good.filter("recorded_at < '2023-07-01'")
    second = good.filter("recorded_at >= '2023-07-01'")
    step = workflows.merge_latest_status(appts, workflows.latest_changes(second.unionByName(first)))
    assert sorted(map(tuple, whole.collect()), key=repr) == sorted(map(tuple, step.collect()), key=repr)


def test_second_batch_goes_on_from_the_first(spark, sf001, scratch_dir):
    given = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in (
        "appointments", "patients", "doctors", "rooms", "admissions", "closing_requests", "intake_requests", "admission_orders"
    )}
    target = f"{scratch_dir}/two-batches"
    closed = []
    for part in (0, 1):
        batch = given["closing_requests"].filter(f"request_id % 2 = {part}")
        result = workflows.close_and_admit(spark, given | {"closing_requests": batch}, target=target)
        closed.append(batch.join(result.filter("accepted"), "request_id").select("appointment_id"))
    after = TableStore(spark, target).read("appointments")
    assert after.join(closed[0].union(closed[1]), "appointment_id", "left_semi").filter("status <> 'Completada'").count() == 0
    assert after.count() == given["appointments"].count()

    accepted = []
    for _ in range(2):  # the same people come twice: the second time their national IDs are known
        accepted.append(workflows.register_and_book(spark, given, target=f"{target}-register").filter("accepted").count())
        workflows.admit_by_natural_key(spark, given, target=target)
    assert accepted[0] > 0 and accepted[1] == 0
    for rows, key in ((TableStore(spark, target).read("admissions"), "admission_id"), (TableStore(spark, f"{target}-register").read("patients"), "patient_id")):
        assert rows.count() == rows.select(key).distinct().count()


def test_changes_in_pieces_one_after_another(spark, sf001, scratch_dir):
    given = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("appointments", "appointment_updates")}
    whole = sorted(map(tuple, workflows.apply_appointment_updates(spark, given).collect()), key=repr)
    pieces = [given["appointment_updates"].filter(c) for c in ("changed_at < '2023-07-01'", "changed_at >= '2023-07-01'")]
    for k, order in enumerate((pieces, pieces[::-1])):
        for piece in order:
            step = workflows.apply_appointment_updates(spark, given | {"appointment_updates": piece}, target=f"{scratch_dir}/pieces{k}")
        assert sorted(map(tuple, step.collect()), key=repr) == whole


def test_archive_twice_adds_nothing(spark, sf001, scratch_dir):
    from wardflow.plans.changes import archive_old_appointments

    first = archive_old_appointments(spark, sf001, target=f"{scratch_dir}/archive").count()
    assert archive_old_appointments(spark, sf001, target=f"{scratch_dir}/archive").count() == first > 0
    live = TableStore(spark, f"{scratch_dir}/archive").read("appointments")
    assert live.count() + first == spark.read.parquet(f"{sf001}/appointments.parquet").distinct().count()
