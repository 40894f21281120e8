"""Phrases whose words come together more often than their own frequency explains.

Each word of a corpus begins one window of the longest length, padded where its piece of
text ends. Counting these windows is enough: a shorter phrase occurs as often as all windows
that begin with it, and ROLLUP sums them up for every length at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autostar.llm.words import blocks, mix, split_words
from autostar.operators.keys import assign_sequential_keys, join_per_key
from autostar.sources.storage import new_work_path

#: Gaps between words are 0, words 1, and what ends a piece of text 2.
KINDS = np.ones(256, np.uint8)
KINDS[[32, 9]] = 0
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``start`` on, ``size`` of them, one range after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _strings(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    offsets = np.r_[0, np.cumsum(size)].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[_ranges(start, size)])])


def lead_windows(column: pa.Array, lang: pa.Array, longest: int) -> pa.RecordBatch:
    """The different windows of some texts and how often each occurs: ``window``, ``n``.

    A window is written as its last word, a tab, the language, a line feed and the other words; the last is
    left empty where the piece of text ends before. One column takes much less room in a shuffle than one for each word.
    """
    found = split_words(column, KINDS)
    word = KINDS[found.data[found.start]] == 1
    piece = np.cumsum(~word) + found.row  # rises at every mark and every new text
    piece, row, hashes = piece[word], found.row[word], found.hash[word]
    start, size = found.start[word], (found.end - found.start)[word] + 1
    at = np.r_[0, np.cumsum(size)]
    # All words in a row with one space between them, so that every phrase is one stretch of bytes.
    data = LOWER[np.r_[found.data, np.uint8(32)][_ranges(start, size)]]
    data[at[1:] - 1] = 32

    room = np.minimum(np.searchsorted(piece, piece, side="right") - np.arange(len(piece)), longest)
    codes = lang.dictionary_encode()
    key = mix(codes.indices.to_numpy().astype(np.uint64)[row] + np.uint64(1))
    padded = np.r_[hashes, np.zeros(longest, np.uint64)]
    for k in range(longest):
        head, key = key, mix(key ^ np.where(room > k, padded[k : k + len(key)], np.uint64(0)))
    # Windows that share their head lie together, which keeps them small on their way.
    order = np.lexsort((key, head))
    new = np.r_[True, key[order][1:] != key[order][:-1]] if len(order) else np.zeros(0, bool)
    first, short = order[new], room[order[new]] < longest
    n = np.diff(np.r_[np.flatnonzero(new), len(order)])
    cut = at[first + np.minimum(room[first], longest - 1)]
    heads = _strings(data, at[first], cut - 1 - at[first])
    tails = _strings(data, cut, np.where(short, 0, at[np.minimum(first + longest, len(at) - 1)] - 1 - cut))
    langs = codes.dictionary.take(codes.indices.take(pa.array(row[first]))).cast(pa.string())
    joined = pc.binary_join_element_wise(pc.binary_join_element_wise(tails, langs, "\t"), heads, "\n")
    return pa.RecordBatch.from_arrays([joined, pa.array(n, pa.int64())], ["window", "n"])


def phrase_counts(documents: DataFrame, longest: int, least: int) -> DataFrame:
    """Occurrences of each phrase of up to ``longest`` words that has ``least`` of them: ``lang``, ``phrase``, ``size``, ``f``.

    The phrase of size 0 stands for all words of a language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 2 << 20):
            windows = lead_windows(batch.column("text"), batch.column("lang"), longest)
            for i in range(0, windows.num_rows, 50_000):
                yield windows.slice(i, 50_000)

    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    head = F.expr("substring(window, instr(window, '\t') + 1)")
    windows = texts.mapInArrow(run, "window string, n bigint").repartition(head).select(head.alias("head"), F.substring_index("window", "\t", 1).alias("tail"), "n")
    counted = windows.groupBy("head", "tail").agg(F.sum("n").alias("n"))
    # Windows and heads too rare to be a phrase count only for the phrases that they begin with.
    frequent = F.sum("n").over(Window.partitionBy("head")) >= least
    head = F.when(frequent, F.col("head")).otherwise(F.substring_index("head", " ", max(1, longest - 2)))
    counted = counted.select(head.alias("head"), F.when((F.col("n") >= least) & (F.col("tail") != ""), F.col("tail")).alias("tail"), "n")
    counted = counted.groupBy("head", "tail").agg(F.sum("n").alias("n"))
    # The language may hold line feeds itself, but no word does.
    names, words = [f"w{k}" for k in range(longest)], F.split(F.substring_index("head", "\n", -1), " ")
    columns = [*[F.get(words, F.lit(k)).alias(name) for k, name in enumerate(names[:-1])], F.col("tail").alias(names[-1])]
    lang = F.expr("left(head, length(head) - length(substring_index(head, '\n', -1)) - 1)").alias("lang")
    sums = counted.select(lang, *columns, "n").rollup("lang", *names).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    size = (F.lit(longest) - F.bit_count("left_out")).cast("int")
    found = sums.withColumn("size", size).where((F.col("size") == 0) | (F.col("size") > 0) & (F.col("f") >= least))
    unpadded = F.size(F.filter(F.array(*names), lambda word: word.isNotNull())) == F.col("size")
    return found.where(unpadded).select("lang", F.concat_ws(" ", *names).alias("phrase"), "size", "f")


def _id(phrase: Column) -> Column:
    """Language and phrase in one column; no phrase has a line feed."""
    return F.concat("lang", F.lit("\n"), phrase)


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, part_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language in ``documents`` (text, lang) by how firmly their words belong together.

    Texts are lower-cased (A-Z) and cut at . , ; : ! ? and line ends; no phrase crosses a cut. A phrase of 2 to
    ``longest`` words needs ``least`` occurrences. Cutting it in two gives the score 1000000 a^2 / (l r), rounded down, of
    its own count a and those of its parts, l and r; its weakest cut counts. A phrase is left out if a longer one
    that contains it has ``part_percent`` of its occurrences. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score``; ties go to the larger ``a``, then to the phrase that sorts first.

    Documents without a language form one, ``und``; null and empty texts have no words; repeated rows count each time;
    other columns are ignored; an empty table gives an empty one.
    """
    spark = documents.sparkSession
    stored = new_work_path(spark, "phrase-counts")
    phrase_counts(documents, longest, least).write.parquet(stored)
    counts = spark.read.parquet(stored)
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))

    part = lambda first, n: _id(F.array_join(F.slice("words", first, n), " "))
    parts = counts.where("size between 1 and %d" % (longest - 1)).select(_id(F.col("phrase")).alias("part"), "f")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cut = join_per_key(cut, parts.select(F.col("part").alias(side), F.col("f").alias(name)), side)
    # Whole numbers of up to 38 digits, since the products pass 64 bits.
    a, l, r = (f"cast({c} as decimal(19,0))" for c in "alr")
    score = F.expr(f"{a} * {a} * 1000000 div ({l} * {r})")
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> slice(words, i, n))))")
    inner = phrases.where("size > 2").select("lang", "a", F.explode(spans).alias("words"))
    longer = inner.groupBy(_id(F.array_join("words", " ")).alias("inner")).agg(F.max("a").alias("longer"))
    ranked = weakest.join(longer, _id(F.col("phrase")) == F.col("inner"), "left")
    ranked = ranked.where(F.col("longer").isNull() | (100 * F.col("longer") < part_percent * F.col("a")))
    ranked = ranked.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # One sort over all languages, so that a large one is ranked by many tasks.
    placed = assign_sequential_keys(ranked, [F.col("lang"), F.col("score").desc(), F.col("a").desc(), F.col("phrase")], "place")
    best = join_per_key(placed, placed.groupBy("lang").agg(F.min("place").alias("first")), "lang")
    best = best.withColumn("rank", F.col("place") - F.col("first") + 1).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return join_per_key(best, words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
