"""Personal data in whole texts: fixed rules, and a learned model for other spellings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.segments import KINDS, SegmentModel, fit_segments, luhn
from ratewise.sources.tables import read_table

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]+")
SHORTEST, WINDOW, MOST = 8, 80, 4
# Strings that may hold personal data in another spelling: numbers with separators, and written-out addresses.
ZONE = re.compile(r"(?<![\w@.+-])(?:[(+]?[0-9][0-9 ().\[\]+/-]{7,}[0-9]"
                  r"|[\w.%+-]{1,40}\s?[(\[]\s?at\s?[)\]]\s?[\w-]{1,40}(?:\s?(?:[(\[]\s?dot\s?[)\]]|\.)\s?[\w-]{1,30}){1,4})(?!\w)", re.I)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their at signs: the name reaches back as far as its characters go."""
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that the fixed rules find, each kind on its own, in order of start and kind."""
    spans = [("email", *span) for span in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def plausible(kind: str, value: str) -> bool:
    """Whether a value has the digits that its kind needs in any spelling."""
    groups = NOT_DIGIT.sub(" ", value).split()
    digits = "".join(groups)
    return {"email": True, "ip": len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def open_zones(text: str, base: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Strings to search, with the rules' spans cut out of them."""
    taken = sorted((start, end) for _, start, end in base)
    first = 0
    for zone in ZONE.finditer(text):
        at = zone.start()
        while first < len(taken) and taken[first][1] <= at:
            first += 1
        for start, end in [*takewhile(lambda span: span[0] < zone.end(), islice(taken, first, None)), (zone.end(), zone.end())]:
            part = text[at:max(at, start)]
            left, right = at + len(part) - len(part.lstrip(" ).]/-")), at + len(part.rstrip(" (+[/-."))
            if right - left >= SHORTEST:
                yield left, right
            at = max(at, end)


def learned_spans(text: str, base: list[tuple[str, int, int]], model: SegmentModel) -> list[tuple[str, int, int]]:
    """Spans of the model that touch none of the rules' spans.

    A long list of numbers is searched a window at a time.  The next window
    begins behind the last span, or at a gap in this one where there was none.
    """
    found = []
    for at, end in open_zones(text, base):
        while end - at >= SHORTEST:
            stop = end
            if end - at > WINDOW:
                gap = text.rfind(" ", at + WINDOW // 2, at + WINDOW)
                stop = gap if gap > 0 else at + WINDOW
            spans = [(kind, at + s, at + e) for kind, s, e in model.decode(text[at:stop], MOST)]
            # What reaches the end of a window may go on behind it.
            if stop < end and len(spans) > 1 and spans[-1][2] == stop:
                spans.pop()
            found += [(kind, s, e) for kind, s, e in spans if plausible(kind, text[s:e])]
            if stop == end and len(spans) < MOST:
                break
            at = spans[-1][2] if spans else max(text.rfind(" ", at + 1, stop), at + WINDOW // 2)
            at += len(text[at:end]) - len(text[at:end].lstrip(" ).]/,-"))
    return found


def respelled(kind: str, value: str) -> list[str]:
    """Other ways to write a value that the rules do not cover."""
    if kind == "email":
        return [value.replace("@", " (at) ").replace(".", " (dot) "), value.replace("@", "[at]")]
    digits = NOT_DIGIT.sub("", value)
    if kind == "phone":
        return [f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}", f"{digits[-10:-7]}-{digits[-7:-4]}-{digits[-4:]}"]
    if kind == "card":
        return [".".join(digits[k:k + 4] for k in range(0, len(digits), 4))]
    return [value.replace(".", "[.]")]


def learn_segments(docs: DataFrame, text_col: str = "text", sample: int = 400) -> SegmentModel:
    """Train the model on at most ``sample`` texts with an at sign or a long number.

    Rule spans in other spellings are the examples to find; long numbers that
    fail every rule are examples to leave alone.  Only such short strings, at
    most ten a text, come to the driver.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                base = rule_spans(text)
                rows += [(kind, text[start:end]) for kind, start, end in base if end - start < 60][:5]
                rows += [("", text[start:end]) for start, end in islice(open_zones(text, base), 5) if end - start <= WINDOW]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], ["kind", "value"])

    texts = (docs.where(F.col(text_col).rlike("@|[0-9]{3}[0-9 ().-]{6}"))
             .select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("draw")))
    # The draws are ranked without their texts, which then need no sorting.
    last = texts.select("draw").distinct().orderBy("draw").limit(sample).agg(F.max("draw")).first()[0]
    texts = texts.where(F.col("draw") <= F.lit(last)).select("text").distinct()
    rows = texts.mapInArrow(strings, "kind string, value string").distinct().orderBy("kind", "value").collect()
    examples = [(row.value, []) for row in rows if not row.kind]
    for row in rows:
        if row.kind:
            examples += [(value, [(row.kind, 0, len(value))]) for value in respelled(row.kind, row.value)]
    return fit_segments(examples)


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, model: SegmentModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id, base, spans``, each a list ``kind:start:end`` in order of start and kind.

    ``base`` holds what the fixed rules find and ``spans`` these and what the
    model adds.  Positions count characters, the end excluded.  Null and empty
    texts have no spans.  Rows that repeat an id are returned one by one.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bases, spans = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = rule_spans(text)
                bases.append(written(base))
                spans.append(written(sorted(base + learned_spans(text, base, model), key=lambda s: (s[1], KINDS.index(s[0])))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bases, pa.string()), pa.array(spans, pa.string())],
                                             ["doc_id", "base", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(
        search, "doc_id long, base string, spans string")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the rules' spans, and all spans."""
    docs = read_table(spark, root, "documents")
    found = personal_data(docs, learn_segments(docs))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
