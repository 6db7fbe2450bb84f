"""Collocations: phrases that occur far more often than their parts suggest, counted in a HAT-trie.

Most phrases are too rare to be part of any result, but only the whole corpus
shows which.  So hashes of word pairs are counted first, then those of three
words that consist of frequent pairs.  The frequent ones fill a bitmap of fixed
size each, and the trie leaves out what the bitmaps rule out.  Hashes that
collide only let more phrases in: counts are always those of whole phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratewise.llm.common import stored, text_or_empty
from ratewise.llm.shingles import MIX, WordHashes
from ratewise.sources.tables import read_table

# Signs that end a piece of text; a phrase never reaches across them.
ENDS = bytes.maketrans(b",;:!?\n\x0B\x0C\r", b"." * 9)
END = b" . "
LONGEST = 3
FOLD = 1_000_000
THIRD = (1 << 32) - 1
BITMAP_BITS = 27
# A bitmap is put together from parts of 4096 bytes, as Spark builds them.
PART_BITS = 15
PARTS = 1 << BITMAP_BITS - PART_BITS
# Within its part, a phrase is counted by the next 32 bits of its hash.
UNCOUNTED = np.uint64(64 - (BITMAP_BITS - PART_BITS) - 32)


def words_of(text: bytes) -> list[bytes]:
    """Words in order, with a full stop of its own where a piece ends."""
    return text.lower().translate(ENDS).replace(b".", END).split()


def joined_hashes(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash of each phrase, by its own hash, with the word behind it."""
    mixed = phrases * MIX
    mixed = ((mixed ^ mixed >> np.uint64(29)) + words) * MIX
    return mixed ^ mixed >> np.uint64(32)


def pair_hashes(words: np.ndarray, lang: int) -> np.ndarray:
    """Hash of each word, by its own hash, with the one behind it."""
    return joined_hashes(words[:-1] ^ np.uint64(lang), words[1:])


def is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def frequent_phrases(texts: DataFrame, least: int, pairs: Broadcast | None = None) -> np.ndarray:
    """Bitmap over hashes of word pairs: a bit is set wherever a pair occurs ``least`` times or more.

    With the bitmap of ``pairs`` given, the same for phrases of three words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, waiting, size = WordHashes(), [], 0

        def counted() -> pa.RecordBatch:
            hashes, n = np.unique(np.concatenate([*waiting, np.empty(0, np.uint64)]) >> UNCOUNTED, return_counts=True)
            # A hash stands as often as it was found; more than ``least`` times make no difference.
            hashes = np.repeat(hashes, np.minimum(n, least))
            parts, starts = np.unique(hashes >> np.uint64(32), return_index=True)
            lists = pa.ListArray.from_arrays(pa.array([*starts, len(hashes)], pa.int32()), pa.array(hashes.astype(np.uint32).view(np.int32)))
            return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), lists], ["part", "hashes"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                if len(words) > 1:
                    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                    ends = hashes == known[b"."]
                    found, whole = pair_hashes(hashes, known[lang.encode()]), ~(ends[:-1] | ends[1:])
                    if pairs is not None:
                        whole &= is_set(pairs.value, found)
                        found, whole = joined_hashes(found[:-1], hashes[2:]), whole[:-1] & whole[1:]
                    waiting.append(found[whole])
                    size += len(waiting[-1])
                if size >= 4 * FOLD:
                    yield counted()
                    waiting, size = [], 0
        yield counted()

    # Hashes travel as one list for each part, which takes half the room of a row for each.
    hashes = texts.mapInArrow(count, "part int, hashes array<int>").repartition("part").select("part", F.explode("hashes").alias("hash"))
    filled = (hashes.groupBy("part", "hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
              .groupBy("part").agg(F.bitmap_construct_agg(F.shiftrightunsigned("hash", 32 - PART_BITS).cast("long")).alias("bits")))
    bitmap = np.zeros((PARTS, 1 << PART_BITS - 3), np.uint8)
    # One row for each part, all of them counted at the same time.
    for row in filled.collect():
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


class PhraseTrie(dict):
    """Counts of phrases of two and three words, by language.

    The mapping numbers the words.  A shallow trie leads from a language and a
    first word to a hash container with one entry for each pair of words that
    followed, the second of them 0 where no phrase goes on; a phrase of two
    words is the sum over its entries.  A container that grows beyond ``burst``
    entries bursts into one for each second word.  When all containers
    together hold ``limit`` entries, the largest leave, each as a whole and in
    order, until half of the room is free.
    """

    def __init__(self, pairs: np.ndarray, triples: np.ndarray, burst: int, limit: int):
        super().__init__()
        self.pairs, self.triples, self.burst, self.limit = pairs, triples, burst, limit
        self.hashes = WordHashes()
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.words: list[bytes] = []
        self.waiting: dict[str, list[np.ndarray]] = {}
        self.unfolded = self.size = 0
        self.containers: dict[tuple, Counter] = {}
        self.bursts: set[tuple[str, int]] = set()
        self[b"."]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number

    def add(self, lang: str, text: bytes) -> None:
        words = words_of(text)
        self.waiting.setdefault(lang, []).append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        self.waiting[lang].append(np.zeros(1, np.int64))
        self.unfolded += len(words)

    def fold(self) -> Iterator[list[tuple[str, bytes, int, int]]]:
        """Move what waits into the containers; yields the counts of single words and, as the empty phrase, of all."""
        hashes = np.fromiter(map(self.hashes.__getitem__, self.words), np.uint64, len(self.words))
        for lang, parts in self.waiting.items():
            ids = np.concatenate([*parts, np.zeros(2, np.int64)])
            counts = np.bincount(ids)
            counts[0] = 0
            yield [(lang, b"", 0, int(counts.sum())), *((lang, self.words[k], 1, int(counts[k])) for k in np.flatnonzero(counts))]
            found = pair_hashes(hashes[ids], self.hashes[lang.encode()])
            frequent = is_set(self.pairs, found) & (ids[:-1] > 0) & (ids[1:] > 0)
            goes_on = frequent[1:] & is_set(self.triples, joined_hashes(found[:-1], hashes[ids[2:]]))
            at = np.flatnonzero(frequent)
            at = at[np.argsort(ids[at], kind="stable")]
            followers = (ids[at + 1] << 32 | np.where(goes_on[at], ids[at + 2], 0)).tolist()
            firsts, starts = np.unique(ids[at], return_index=True)
            for first, start, end in zip(firsts.tolist(), starts.tolist(), [*starts[1:].tolist(), len(at)]):
                self.put((lang, first), followers[start:end])
        self.waiting.clear()
        self.unfolded = 0

    def put(self, key: tuple[str, int], followers: list[int] | Counter) -> None:
        if key not in self.bursts:
            container = self.containers.setdefault(key, Counter())
            self.size -= len(container)
            container.update(followers)
            self.size += len(container)
            if len(container) <= self.burst:
                return
            self.bursts.add(key)
            followers = self.containers.pop(key)
            self.size -= len(followers)
        for pair, n in Counter(followers).items():
            container = self.containers.setdefault((*key, pair >> 32), Counter())
            self.size += (pair & THIRD) not in container
            container[pair & THIRD] += n

    def run(self, key: tuple) -> list[tuple[str, bytes, int, int]]:
        """The subtree below ``key`` as sorted rows: language, phrase, number of words, count."""
        lang, first, *burst = key
        counts: Counter = Counter()
        for pair, n in self.containers.pop(key).items():
            second, third = (burst[0], pair) if burst else (pair >> 32, pair & THIRD)
            counts[first, second] += n
            if third:
                counts[first, second, third] += n
        return sorted((lang, b" ".join([self.words[k] for k in phrase]), len(phrase), n) for phrase, n in counts.items())

    def leave(self, room: int) -> Iterator[list[tuple[str, bytes, int, int]]]:
        """Runs of the largest subtrees, until at most ``room`` entries are left."""
        for key in sorted(self.containers, key=lambda k: -len(self.containers[k])):
            if self.size <= room:
                break
            self.size -= len(self.containers[key])
            yield self.run(key)
        if not self.containers:
            self.clear()


def phrase_runs(texts: DataFrame, least: int, burst: int, limit: int) -> DataFrame:
    """Sorted runs of partial counts: ``lang, phrase, words, n``; the empty phrase counts all words."""
    share = texts.sparkSession.sparkContext.broadcast
    pairs = share(frequent_phrases(texts, least))
    triples = share(frequent_phrases(texts, least, pairs))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        trie = PhraseTrie(pairs.value, triples.value, burst, limit)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                trie.add(lang, text.as_py())
                if trie.unfolded >= FOLD:
                    yield from trie.fold()
                    # Word numbers only start anew when no container needs them.
                    if len(trie.words) > limit:
                        yield from trie.leave(0)
                    elif trie.size > limit:
                        yield from trie.leave(limit // 2)
        yield from trie.fold()
        yield from trie.leave(0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for run in runs(batches):
            rows += run
            if len(rows) >= 50_000:
                yield batch_of(rows)
                rows = []
        yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ((),) * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.int32(), pa.int64()))],
                                          ["lang", "phrase", "words", "n"])

    return (texts.mapInArrow(count, "lang string, phrase binary, words int, n long")
            .withColumn("phrase", F.col("phrase").cast("string")))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 10, absorbed: int = 50,
                 top: int = 2000, burst: int = 20_000, limit: int = 1_500_000) -> DataFrame:
    """The best phrases of two or three words in each language.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  ``a`` counts the
    phrase, ``l`` and ``r`` its two parts where it is cut, ``n`` all words.  The
    score is ``a * a / (l * r)`` in millionths, rounded down, at the cut where
    it is lowest, the first of equals.  Phrases need ``least`` occurrences.
    One that a longer phrase holds gives way to it if that occurs at least
    ``absorbed`` percent as often.  ASCII capitals count as small letters.

    A null language is ``und``; null and empty texts have no words.  Repeated
    rows count each time.  An empty table gives no rows.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), text_or_empty(text_col).cast("binary").alias("text"))
    runs = phrase_runs(texts, least, burst, limit)
    # Runs meet by the first two words of their phrases, so no partition gets all that follows a frequent word.
    prefix = F.substring_index("phrase", " ", 2)
    counts = stored(runs.repartition("lang", prefix).withColumn("prefix", prefix)
                    .groupBy("lang", "prefix", "phrase", "words").agg(F.sum("n").alias("n"))
                    .where((F.col("n") >= least) | (F.col("words") == 0)).drop("prefix"), "phrases")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = phrases.withColumn("cut", cut).withColumns({
        "left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - words)")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    wide = {k: f"CAST({k} AS DECIMAL(15, 0))" for k in "alr"}
    score = F.expr(f"CAST(1000000 AS DECIMAL(7, 0)) * {wide['a']} * {wide['a']} div ({wide['l']} * {wide['r']})")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
              .select("lang", "phrase", "a", "at.l", "at.r", "at.score"))

    # A phrase of three words holds two of two.
    inner = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    holders = (phrases.where(F.col("words") == LONGEST).select("lang", inner.alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("holder")))
    free = scored.join(holders, ["lang", "phrase"], "left").where(
        F.col("holder").isNull() | (100 * F.col("holder") < absorbed * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    # One row per language.
    totals = counts.where("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best collocations of each language in all documents."""
    return collocations(read_table(spark, root, "documents"))
