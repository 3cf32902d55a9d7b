"""The session helper never changes an active session's settings."""

from wardflow.session import RECOMMENDED, build_session


def test_active_session_is_returned_unchanged(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    same = build_session(shuffle_partitions=1234)
    assert same is spark
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_recommended_settings_turn_on_adaptive_execution():
    assert RECOMMENDED["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED["spark.sql.session.timeZone"] == "UTC"
