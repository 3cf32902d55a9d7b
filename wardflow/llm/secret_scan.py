"""Secret scans: patterns for known forms, and a small network for strings that only look like secrets.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings.  Every other long string with a digit in it is a candidate, and so is
what a known secret leaves of one.  A convolutional network reads all of its
characters, in overlapping windows, together with the text around it and gives
the probability that it is a secret.

The network is trained on a bounded sample of strings from the same documents:
known secrets, with and without the words that give them away, against strings
that do not look random.  As secrets come in more forms than the patterns know,
and ordinary strings in more than a corpus shows, random keys on the one hand and dates, phone and
serial numbers, paths, file names and the like on the other are put in the places of such
strings.  The probabilities are calibrated on strings held out from training and on forms that
training never shows; the threshold is the highest that still finds the wanted share of
the known secrets and of each form of key, within a limit on false alarms.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm.common import add_columns, read_table, slices
from wardflow.operators.runtime import materialize

ASSIGN_NAME = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGN = re.compile(ASSIGN_NAME + "([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
#: Each kind's pattern, the group that must have a least length, and that length. Their order breaks ties.
KINDS = {"assign": (ASSIGN, 2, 12), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18), "hex": (re.compile("[0-9a-f]+"), 0, 16)}
HEX_RUN = re.compile("[0-9a-f]{16,}")  # the same runs as the pattern finds, without stopping at shorter ones
CANDIDATE = re.compile("[A-Za-z0-9+/_.=-]{12,}")
EMBEDDED = ";base64,"
LEARNED = "learned"

BEFORE, WINDOW = 24, 64  # characters that the network reads at once: so many before a place, and all in all
STEP, AFTER = 32, 8  # from one window to the next, and the least that is read after a candidate
FILTERS, WIDTH, ALPHABET = 24, 5, 129

#: Where letters and digits alternate, or capitals follow small letters.
SWITCH = re.compile("(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[0-9]|(?<=[0-9])[A-Za-z]")
DIGITS, SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
CANDIDATE_LETTERS = DIGITS + SMALL + SMALL.upper() + "+/_.=-"
#: Forms of random keys as (text before, letters, least length, greatest length) of each part: those to train on, and those to test on only.
SHOWN_FORMS = [
    [("", DIGITS + SMALL + SMALL.upper(), 16, 64)], [("", DIGITS + SMALL, 16, 64)], [("", DIGITS + SMALL.upper(), 16, 64)],
    [("", DIGITS + SMALL + SMALL.upper() + "+/", 24, 64)],
]
UNSEEN_FORMS = {
    "prefixed": [("ghp_", DIGITS + SMALL + SMALL.upper(), 36, 36)],
    "signed": [("eyJ", DIGITS + SMALL + SMALL.upper() + "_-", 17, 33), (".eyJ", DIGITS + SMALL + SMALL.upper() + "_-", 40, 80)],
    "numbered": [("xoxb-", DIGITS, 11, 12), ("-", DIGITS + SMALL + SMALL.upper(), 24, 24)],
    "capital hexadecimal": [("", DIGITS + "ABCDEF", 32, 64)],
}

#: Forms of ordinary strings: # is a digit, ~ a hexadecimal digit, @ a word and ^ a capitalised one.  Those to train on, and those to test on only.
PLAIN_FORMS = [
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~", "+#-###-###-####", "+##-##-########", "978-#-##-######-#", "20##-##-##T##", "20######T######Z", "IMG_20######_######.jpg",
    "^-20##-######-A", "^/20##/#####", "src/@s/^#/@.tsx", "/usr/@/@-#.#.##/@.so", "www.@.com/@/20##/##/@-@", "@.@##=@.example.org", "@-@-#.##.#.tar.gz", "@_@_##_@", "@.@.^^#.@",
    "###.###.##.###", "########.######", "#####-####-####", "################", "@/@/##-@-@.html", "^^##^.@", "@=#########", "--------##------", "@_####-##-##.csv", "#.##.###-@.#",
]
UNSEEN_PLAIN_FORMS = {
    "file": ["DSC_####-@.png", "@/@/@_v##.docx", "@_20##-##-##_##-##.log", "lib/@/^##.java"],
    "number": ["###-##-####-###", "ORD.20##.####.##", "+##.###.###.##.##", "T-####-##/####"],
    "address": ["@.@.net/@#/@-@", "10.####/@.20##.######", "com.@.@##.^^"],
}
#: Words in the strings to train on, and in those to test on.
SHOWN_WORDS = (
    "about account after annual archive backup before budget button cache center change client common config country course daily data default detail document download "
    "editor english error event example export family feature final folder format frame general global group guide header health history home image index input issue "
    "item journal language letter level library light list local login main market member message model module month music network news notes number object office order "
    "page parent part people photo picture place plan point power press price print process product profile project public quality query reader record region release remote "
    "report request research result review route sales sample school screen script search section server service session setting shared simple social source special stage "
    "standard start state status store story street student style summary support system table target team template test theme time title total train travel type update user value version video view water week window work world year"
).split()
UNSEEN_WORDS = "acoustic billing campus delivery engine forest garden hotel invoice kitchen laundry meeting nature orchard parking railway season traffic upload village winter".split()

#: Where strings stand if the documents hold none to take the places of.
PLACES = ["\nsee ", "number is ", "in the file ", "(", '"', "from ", "id: ", "\0"]


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans of the patterns as (start, order of the kind, end), sorted."""
    found = []
    lower = text.lower()
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        if kind == "assign" and not any(word in lower for word in ("passw", "secret", "token", "api")):
            continue
        for m in (HEX_RUN if kind == "hex" else pattern).finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), order, m.end()))
    return sorted(found)


def without_known(text: str, known: list[tuple[int, int, str]]) -> str:
    """``text`` with blanks in place of its known secrets; all other characters keep their places."""
    out, at = [], 0
    for start, _, end in known:
        if end > at:
            out += [text[at:start], " " * (end - max(start, at))]
            at = end
    return "".join([*out, text[at:]])


def other_candidates(rest: str) -> list[tuple[int, int]]:
    """Spans of long strings with a digit in ``rest``, a text without its known secrets; not what an embedded file consists of."""
    return [m.span() for m in CANDIDATE.finditer(rest) if re.search("[0-9]", m[0]) and not rest.endswith(EMBEDDED, 0, m.start())]


def looks_random(text: str) -> bool:
    """Whether some stretch of ``text`` changes between letters, capitals and digits more often than names and numbers do."""
    parts = re.split("[./=]", re.sub("[+_-]", "", text))
    return any(len(p) >= 12 and 4 * len(SWITCH.findall(p)) >= len(p) for p in parts)


def without_cue(text: str, start: int, order: int) -> tuple[str, int]:
    """``text`` around a known secret without the key name or prefix that gives it away, and where the secret starts in it."""
    value = start
    if order == 0:
        value = ASSIGN.match(text, start).start(2)
    elif order == 1:
        value += len("AKIA")
    elif named := re.search(ASSIGN_NAME + r"$", text[max(0, start - BEFORE) : start], re.IGNORECASE | re.ASCII):
        start -= len(named[0])
    before = text[max(0, start - BEFORE) : start]
    return before + text[value : value + WINDOW], len(before)


def surroundings(text: str, start: int) -> str:
    """The characters that the network reads at ``start``, of fixed length."""
    return text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + text[start : start + WINDOW - BEFORE].ljust(WINDOW - BEFORE, "\0")


def readings(text: str, start: int, end: int) -> list[str]:
    """Overlapping windows over all of a candidate and the text right before and after it."""
    last = end + AFTER - (WINDOW - BEFORE)  # a window from here on reaches far enough
    return [surroundings(text, at) for at in range(start, max(start + 1, last + STEP), STEP)]


def _codes(windows: list[str]) -> np.ndarray:
    """One row of character numbers per window; all characters beyond ASCII share one."""
    points = np.frombuffer("".join(windows).encode("utf-32-le", "replace"), "<u4")
    return np.minimum(points, ALPHABET - 1).astype(np.int64).reshape(len(windows), WINDOW)


@dataclass
class CharacterNetwork:
    """Convolution over characters, the maximum over places, and a calibrated logistic output."""

    kernels: np.ndarray  # place in the kernel, character, filter
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0
    recall: dict[str, float] = field(default_factory=dict)  # by form of key that training did not show
    false_alarms: dict[str, float] = field(default_factory=dict)  # by form of ordinary string that training did not show

    def _convolve(self, codes: np.ndarray) -> np.ndarray:
        steps = WINDOW - WIDTH + 1
        return sum(self.kernels[j][codes[:, j : j + steps]] for j in range(WIDTH)) + self.bias

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return np.maximum(self._convolve(codes).max(1), 0) @ self.weights + self.offset

    def probabilities(self, windows: list[str], block: int = 2048) -> np.ndarray:
        parts = [self.logits(_codes(windows[i : i + block])) for i in range(0, len(windows), block)]
        return 1 / (1 + np.exp(-(self.scale * np.concatenate([np.zeros(0), *parts]) + self.shift)))

    def learn(self, codes: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step down the gradient of the log loss."""
        values = self._convolve(codes)
        top = values.argmax(1)  # the gradient passes through the place of the maximum only
        peak = np.take_along_axis(values, top[:, None], 1)[:, 0]
        active = np.maximum(peak, 0)
        error = (1 / (1 + np.exp(-(active @ self.weights + self.offset))) - labels) / len(labels)
        back = error[:, None] * self.weights * (peak > 0)
        self.weights -= rate * (active.T @ error + 1e-4 * self.weights)
        self.offset -= rate * error.sum()
        self.bias -= rate * back.sum(0)
        for j in range(WIDTH):
            np.add.at(self.kernels[j], (np.take_along_axis(codes, top + j, 1), np.arange(FILTERS)), -rate * back)


def planted_keys(windows: list[str], forms: list[list[tuple[str, str, int, int]]], rng: np.random.Generator) -> list[str]:
    """What is read of random keys of ``forms`` that take the places of the strings in ``windows``; windows from within a string are left out."""
    made = []
    for seen in windows:
        if seen[BEFORE - 1] in CANDIDATE_LETTERS:
            continue
        form = forms[rng.integers(len(forms))]
        key = "".join(before + "".join(rng.choice(list(letters), rng.integers(least, most + 1))) for before, letters, least, most in form)
        after = seen[BEFORE:].lstrip(CANDIDATE_LETTERS)
        made += readings(seen[:BEFORE] + key + after, BEFORE, BEFORE + len(key))
    return made


def planted_plain(places: list[str], forms: list[str], words: list[str], rng: np.random.Generator) -> list[str]:
    """What is read of ordinary strings of ``forms`` that take the places of the strings in ``places``."""

    def part(sign: re.Match) -> str:
        word = words[rng.integers(len(words))]
        return {"#": str(rng.integers(10)), "~": "0123456789abcdef"[rng.integers(16)], "@": word, "^": word.capitalize()}[sign[0]]

    made = []
    for seen in places:
        string = re.sub("[#~@^]", part, forms[rng.integers(len(forms))])
        made += readings(seen[:BEFORE] + string + seen[BEFORE:].lstrip(CANDIDATE_LETTERS), BEFORE, BEFORE + len(string))
    return made


def _places(windows: list[str], least: int, rng: np.random.Generator) -> list[str]:
    """``windows`` that start at a string, and made-up ones up to the number ``least``."""
    found = [w for w in windows if w[BEFORE - 1] not in CANDIDATE_LETTERS]
    return found + [PLACES[k].rjust(BEFORE, "\0") + " and" for k in rng.integers(len(PLACES), size=max(0, least - len(found)))]


def train(windows: list[str], labels: list[bool], recall: float = 0.98, false_alarms: float = 0.01, epochs: int = 22, seed: int = 7) -> CharacterNetwork:
    """A network for labelled findings, random keys and ordinary strings; without findings it learns from the other two.

    A fifth is held out to calibrate the probabilities.  The threshold is the
    highest that still finds the share ``recall`` of the secrets held out, and
    of the keys of each form that training did not show; but never so low that more than the share
    ``false_alarms`` of the ordinary strings of any such form would count as secrets.
    """
    y = np.array(labels, float)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, used = order[: len(y) // 5], order[len(y) // 5 :]
    places = _places([windows[i] for i in used if not y[i]], 3000, rng)
    shown, plain = planted_keys(places, SHOWN_FORMS, rng), planted_plain(places * 2, PLAIN_FORMS, SHOWN_WORDS, rng)
    places = _places([windows[i] for i in held if not y[i]], 1000, rng)
    unseen = {name: planted_keys(places, [form], rng) for name, form in UNSEEN_FORMS.items()}
    ordinary = {name: planted_plain(places, forms, UNSEEN_WORDS, rng) for name, forms in UNSEEN_PLAIN_FORMS.items()}
    codes, truth = _codes([windows[i] for i in used] + shown + plain), np.concatenate([y[used], np.ones(len(shown)), np.zeros(len(plain))])
    net = CharacterNetwork(rng.normal(0, 0.1, (WIDTH, ALPHABET, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), 0.0)
    for epoch in range(epochs):
        turn = rng.permutation(len(truth))
        for i in range(0, len(turn), 64):
            net.learn(codes[turn[i : i + 64]], truth[turn[i : i + 64]], 1.0 / (1 + epoch / 10))
    keys, others = ([w for made in group.values() for w in made] for group in (unseen, ordinary))
    logits = net.logits(_codes([windows[i] for i in held] + keys + others))
    truth = np.concatenate([y[held], np.ones(len(keys)), np.zeros(len(others))])
    for _ in range(500):  # Platt scaling
        error = 1 / (1 + np.exp(-(net.scale * logits + net.shift))) - truth
        net.scale -= 0.05 * float((error * logits).mean())
        net.shift -= 0.05 * float(error.mean())
    found = {name: np.sort(net.probabilities(made)) for name, made in {"known": [windows[i] for i in held if y[i]], **unseen}.items() if made}
    spared = {name: np.sort(net.probabilities(made)) for name, made in ordinary.items()}
    lowest = max(float(np.nextafter(p[int((1 - false_alarms) * len(p))], 1)) for p in spared.values())
    net.threshold = max(lowest, min(float(p[int((1 - recall) * len(p))]) for p in found.values()))
    net.recall = {name: float((p >= net.threshold).mean()) for name, p in found.items() if name in unseen}
    net.false_alarms = {name: float((p >= net.threshold).mean()) for name, p in spared.items()}
    return net


def _first(found: set[tuple[bool, str]], most: int) -> list[tuple[bool, str, int]]:
    """The first ``most`` windows of either label, in an order given by a hash, which comes third."""
    hashed = sorted((zlib.crc32(seen.encode("utf-8", "replace")), seen, secret) for secret, seen in found)
    return [(secret, seen, draw) for label in (True, False) for draw, seen, secret in [h for h in hashed if h[2] == label][:most]]


def labelled_findings(docs: DataFrame, text_col: str = "text", most: int = 4000) -> tuple[list[str], list[bool]]:
    """Findings to train on: up to ``most`` different ones of either label, drawn by hash from all documents.

    A task passes on its own first ``most``, among which are all of its
    findings that can be among the first of all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[bool, str]] = set()
        for batch in slices(batches):
            for text in filter(None, batch.column(0).to_pylist()):
                known = known_secrets(text)
                found |= {(True, surroundings(text, s)) for s, _, _ in known}
                found |= {(True, surroundings(*without_cue(text, s, order))) for s, order, _ in known}
                rest = without_known(text, known)
                found |= {(False, seen) for s, e in other_candidates(rest) if not looks_random(rest[s:e]) for seen in readings(rest, s, e)}
            if len(found) > 8 * most:
                found = {(secret, seen) for secret, seen, _ in _first(found, most)}
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*_first(found, most))], ["secret", "seen", "draw"])

    found = materialize(docs.select(text_col).mapInArrow(run, "secret boolean, seen string, draw long").distinct())
    rows = [r for secret in (True, False) for r in found.filter(F.col("secret") == secret).orderBy("draw", "seen").limit(most).collect()]
    return [r.seen for r in rows], [r.secret for r in rows]


def secret_spans(text: str, net: CharacterNetwork | None) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Known secrets, and all secrets, as (start, order of the kind, end)."""
    known = known_secrets(text)
    rest = without_known(text, known) if net else ""
    others = other_candidates(rest)
    if not others:
        return known, known
    windows = [readings(rest, *span) for span in others]
    firsts = np.cumsum([0, *map(len, windows[:-1])])
    highest = np.maximum.reduceat(net.probabilities([w for of_one in windows for w in of_one]), firsts)
    return known, sorted(known + [(s, len(KINDS), e) for (s, e), p in zip(others, highest) if p >= net.threshold])


def _written(spans: list[tuple[int, int, str]]) -> str:
    names = [*KINDS, LEARNED]
    return ",".join(f"{names[order]}:{start}:{end}" for start, order, end in spans)


def scan(docs: DataFrame, net: CharacterNetwork | None, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets of each whole text instead of the text.

    ``n_assign``, ``n_access`` and ``n_hex`` count known secrets and
    ``base_sha256`` is a digest of their spans; ``spans`` lists all secrets as
    ``kind:start:end``, in code points, by start.  A null text counts as empty.
    """
    added = T.StructType(
        [T.StructField(f"n_{kind}", T.LongType()) for kind in KINDS] + [T.StructField(c, T.StringType()) for c in ("base_sha256", "spans")]
    )

    def compute(columns: list[list]) -> list[list]:
        rows = []
        for text in columns[0]:
            known, spans = secret_spans((text or b"").decode("utf-8", "replace"), net)
            counts = [sum(order == k for _, order, _ in known) for k in range(len(KINDS))]
            rows.append((*counts, hashlib.sha256(_written(known).encode()).hexdigest(), _written(spans)))
        return [list(c) for c in zip(*rows)] or [[]] * len(added)

    return add_columns(docs, [text_col], added, compute, [text_col])


def redact(docs: DataFrame, net: CharacterNetwork | None, text_col: str = "text", length_col: str = "n_chars", mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret, and ``length_col``, if there is one, set anew.

    Texts without a secret, null ones too, stay as they are, and so does their
    length.
    """

    def clean(text: str) -> str:
        out, at = [], 0
        for start, _, end in secret_spans(text, net)[1]:
            if end > at:
                out += [text[at:start], mark] if start >= at else []
                at = end
        return "".join([*out, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            old = batch.column(text_col).to_pylist()
            new = [t and clean(t) for t in old]
            batch = batch.set_column(batch.schema.get_field_index(text_col), text_col, pa.array(new, pa.string()))
            if length_col in batch.schema.names:
                counts = [n if a == b else len(b) for n, a, b in zip(batch.column(length_col).to_pylist(), old, new)]
                batch = batch.set_column(batch.schema.get_field_index(length_col), length_col, pa.array(counts, batch.schema.field(length_col).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """The secrets in every document of the ``documents`` table."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return scan(docs, train(*labelled_findings(docs)))
