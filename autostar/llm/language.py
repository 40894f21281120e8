"""Languages of texts, and of the parts of mixed-language texts.

Every word gets a score per language from its letter n-grams; the script of its letters rules out
languages that are not written in it. The best sequence of languages over a text's words, with
a penalty for each switch (Viterbi), labels spans, and the language with most letters is the text's.

What is a letter, and of which script, comes from the Unicode character database. Code points are worked
out for all characters of a column at once, and only where they lie outside ASCII.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autostar.llm.rows import numbered, stored_rows, without_rows
from autostar.llm.words import SMALL_BLOCK, blocks, text_bytes

UNKNOWN = "und"
SCRIPTS = (
    "none latin greek cyrillic armenian hebrew arabic indic thai georgian ethiopic hangul kana han other".split()
)
BITS = 16  # slots of the table for each length of n-gram
LENGTHS = (2, 3, 4)  # bytes; a word's edges count as one
SWITCH = 12.0  # what a change of language must gain
_AT_ONCE = 1 << 13  # words scored together
_WEIGHT = 0.4  # overlapping n-grams say less than independent ones would
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


@lru_cache(maxsize=1)
def _scripts() -> np.ndarray:
    """The script of each code point by its Unicode name; 0 for what is neither a letter nor a mark on one."""
    words = {"LATIN": "latin", "GREEK": "greek", "CYRILLIC": "cyrillic", "ARMENIAN": "armenian", "HEBREW": "hebrew", "ARABIC": "arabic"}
    words |= dict.fromkeys("DEVANAGARI BENGALI GURMUKHI GUJARATI ORIYA TAMIL TELUGU KANNADA MALAYALAM SINHALA".split(), "indic")
    words |= {"THAI": "thai", "GEORGIAN": "georgian", "ETHIOPIC": "ethiopic", "HANGUL": "hangul", "HIRAGANA": "kana", "KATAKANA": "kana", "CJK": "han"}
    table, other = np.zeros(0x110000, np.uint8), SCRIPTS.index("other")
    for code in range(0x41, 0x32400):  # no letters are assigned beyond
        if unicodedata.category(chr(code))[0] in "LM":
            name = unicodedata.name(chr(code), "").replace("-", " ").split()
            table[code] = next((SCRIPTS.index(words[w]) for w in name[:3] if w in words), other)
    return table


def _script_of(data: np.ndarray) -> np.ndarray:
    """The script of the character that begins at each byte of UTF-8 text (0 at its later bytes)."""
    table = _scripts()
    script = table[:128][data & 127] * (data < 128)
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int64)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = first & (0x7F >> size)
        for k in range(1, 4):
            more = size > k
            code[more] = code[more] << 6 | data[lead[more] + k] & 63
        script[lead] = table[code]
    return script


class Letters(NamedTuple):
    """Words (runs of letters) of a text column."""

    data: np.ndarray  # bytes, with a line feed after each row
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    bounds: np.ndarray  # words of row i are bounds[i]:bounds[i + 1]


def find_words(text: pa.Array) -> Letters:
    data, offsets = text_bytes(pc.binary_join_element_wise(pc.fill_null(text, ""), "\n", ""))
    script = _script_of(data)
    inner = (data & 0xC0) == 0x80
    for _ in range(3):  # the later bytes of a character belong to the script of the first
        script[1:] = np.where(inner[1:], script[:-1], script[1:])
    letter = script > 0
    edge = np.flatnonzero(np.diff(np.r_[False, letter, False].astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    highest = np.maximum.reduceat(script, start) if len(start) else script[:0]
    return Letters(data, start, end, highest, np.searchsorted(start, offsets))


def ngrams(found: Letters) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all n-grams, word by word, and where each word's begin."""
    size = found.end - found.start + 1  # the byte after a word stands for its edge
    first = np.r_[0, np.cumsum(size)]
    at = np.arange(first[-1]) + np.repeat(found.start - first[:-1], size)
    byte = _FOLD[found.data[at]]
    byte[first[1:] - 1] = 0
    offset = np.arange(len(at)) - np.repeat(first[:-1], size)
    columns, code = [], byte.copy()
    for k in range(1, max(LENGTHS)):
        before = np.zeros_like(byte)
        before[k:] = byte[:-k]
        code = code + (np.where(offset >= k, before, 0) << np.uint32(8 * k))
        if k + 1 in LENGTHS:
            # N-grams that would begin before the word's edge repeat a shorter one.
            mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            slot = ((mixed ^ (mixed >> np.uint32(16))) & np.uint32((1 << BITS) - 1)).astype(np.int64)
            columns.append(slot + (LENGTHS.index(k + 1) << BITS))
    return np.stack(columns, axis=1), first


class Model(NamedTuple):
    languages: list[str]  # the most frequent first
    scores: np.ndarray  # (slots, languages), log-probability relative to the mean language
    written: np.ndarray  # (scripts, languages), whether the language uses the script


def train(documents: DataFrame, per_language: int = 5_000) -> Model:
    """Learn from ``text`` and ``lang`` of up to ``per_language`` documents of each language.

    Which documents are used follows from a hash of ``doc_id``. Rows without a language or a letter teach
    nothing. There is one model row per language, so its size depends on their number only.
    """
    drawn = documents.where("lang is not null").select("doc_id", "lang", F.pmod(F.hash("doc_id"), F.lit(256)).alias("part"))
    for group in (["lang", "part"], ["lang"]):  # in parts first, so that no task sorts all documents of a language
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        drawn = drawn.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    drawn = drawn.select("doc_id").distinct()
    rows = documents.where("lang is not null").select("doc_id", "text", "lang").join(drawn, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict = {}
        for batch in blocks(batches, "text", SMALL_BLOCK):
            found = find_words(batch.column("text"))
            slots, first = ngrams(found)
            row = first[found.bounds]
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                if row[i + 1] > row[i]:
                    total, scripts = grams.setdefault(lang, (np.zeros(len(LENGTHS) << BITS), np.zeros(len(SCRIPTS))))
                    total += np.bincount(slots[row[i] : row[i + 1]].ravel(), minlength=len(total))
                    words = slice(found.bounds[i], found.bounds[i + 1])
                    scripts += np.bincount(found.script[words], minlength=len(scripts))
        for lang, (total, scripts) in grams.items():
            at = np.flatnonzero(total)
            rows = [pa.array([lang] * (len(at) + len(scripts))), pa.array(np.r_[at, -1 - np.arange(len(scripts))]), pa.array(np.r_[total[at], scripts].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(rows, ["lang", "slot", "n"])

    counts = rows.select("text", "lang").mapInArrow(run, "lang string, slot bigint, n bigint")
    table = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages, which = np.unique(np.array(table.column("lang").to_pylist(), object), return_inverse=True)
    slot, n = table.column("slot").to_numpy(), table.column("n").to_numpy()
    grams, scripts = np.zeros((len(LENGTHS) << BITS, len(languages))), np.zeros((len(SCRIPTS), len(languages)))
    grams[slot[slot >= 0], which[slot >= 0]] = n[slot >= 0]
    scripts[-1 - slot[slot < 0], which[slot < 0]] = n[slot < 0]
    by_size = np.argsort(-grams.sum(axis=0), kind="stable")
    grams, scripts = grams[:, by_size], scripts[:, by_size]
    if not len(languages):
        return Model([], grams.astype(np.float32), scripts > 0)
    scores = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * len(grams)))
    scores -= scores.mean(axis=1, keepdims=True)
    return Model(languages[by_size].tolist(), (_WEIGHT * scores).astype(np.float32), scripts >= 0.01 * scripts.sum(axis=0))


def word_scores(found: Letters, model: Model) -> np.ndarray:
    """(words, languages): how well each word fits each language."""
    total = np.zeros((len(found.start), len(model.languages)), np.float32)
    # A few words at a time, so that the many n-grams stay in the processor's cache.
    for i in range(0, len(total), _AT_ONCE):
        some = slice(i, i + _AT_ONCE)
        slots, first = ngrams(found._replace(start=found.start[some], end=found.end[some]))
        fit = model.scores.take(slots[:, 0], axis=0)
        for k in range(1, slots.shape[1]):
            fit += model.scores.take(slots[:, k], axis=0)
        total[some] = np.add.reduceat(fit, first[:-1], axis=0)
    if not len(total):
        return total
    open_ = model.written[found.script]
    # A script that no known language uses rules none out.
    return np.where(open_ | ~open_.any(axis=1, keepdims=True), total, total.min(axis=1, keepdims=True) - SWITCH)


def best_path(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The language of every word, for all rows side by side."""
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    begin, size = bounds[:-1][order], size[order]
    steps = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(steps), side="left")  # rows that have a word at each step
    came = np.zeros(scores.shape, np.uint8 if scores.shape[1] < 256 else np.uint16)
    label = np.zeros(len(scores), np.int64)
    own = np.arange(scores.shape[1])
    state = scores[begin[: active[0]]].astype(np.float64) if steps else scores
    finals = np.zeros(len(size), np.int64)
    for t in range(1, steps):
        k = active[t]
        if k < len(state):
            finals[k : len(state)] = state[k:].argmax(axis=1)
            state = state[:k]
        top = state.argmax(axis=1)
        switched = state[np.arange(k), top][:, None] - SWITCH
        stay = state >= switched
        at = begin[:k] + t
        came[at] = np.where(stay, own, top[:, None])
        state = np.where(stay, state, switched) + scores[at]
    if steps:
        finals[: len(state)] = state.argmax(axis=1)
    current = finals
    for t in range(steps - 1, -1, -1):
        k = active[t]
        at = begin[:k] + t
        label[at] = current[:k]
        current[:k] = came[at, current[:k]] if t else current[:k]
    return label


_SPANS = "array<struct<lang:string,start:bigint,end:bigint>>"


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every one of ``documents`` (doc_id, text).

    ``spans`` are stretches of words in one language: (lang, start, end), in bytes of the text's UTF-8 code. ``lang_pred``
    is the language with most letters, the one more frequent in training if equal, and ``score`` its share of all
    letters, lowered if the next best language fits its words nearly as well. Null texts, texts without letters, and any text if no
    language was learnt, give "und", 0 and no spans. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN])
        for batch in blocks(batches, "text"):
            found = find_words(batch.column("text"))
            n, many = batch.num_rows, len(model.languages)
            if not many:
                found = found._replace(start=found.start[:0], end=found.end[:0], script=found.script[:0], bounds=np.zeros(n + 1, np.int64))
            scores = word_scores(found, model)
            label = best_path(scores, found.bounds)
            row = np.repeat(np.arange(n), np.diff(found.bounds))
            letters = np.bincount(row * many + label, weights=found.end - found.start, minlength=n * many).reshape(n, many)
            fit = np.zeros((n, many))
            np.add.at(fit, row, scores)
            # A mark without a letter makes no text.
            written = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\pL"), False).to_numpy(zero_copy_only=False)
            some = (np.diff(found.bounds) > 0) & written
            top = letters.argmax(axis=1) if many else np.zeros(n, np.int64)
            share = np.zeros(n)
            if many:
                line = np.arange(n)
                others = np.where(np.arange(many) == top[:, None], -np.inf, fit).max(axis=1)
                lead = np.clip(fit[line, top] - others, -50, 50)
                share = np.where(some, letters[line, top] / np.maximum(1, letters.sum(axis=1)) / (1 + np.exp(-np.maximum(lead, 0))), 0.0)
            new = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(label) != 0)][: len(row)])
            offsets = np.searchsorted(row[new], np.arange(n + 1)).astype(np.int32)
            begin = np.r_[0, np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)]
            last = np.r_[new[1:], len(row)][: len(new)] - 1
            struct = pa.StructArray.from_arrays(
                [names.take(pa.array(label[new])), pa.array(found.start[new] - begin[row[new]]), pa.array(found.end[last] - begin[row[new]])],
                ["lang", "start", "end"],
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), names.take(pa.array(np.where(some, top, many))), pa.array(share), pa.ListArray.from_arrays(pa.array(offsets), struct)],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, spans {_SPANS}")


def document_languages(documents: DataFrame) -> DataFrame:
    """Predict the language of every document; a quarter of the ids (crc32 of the id as text, modulo 4, is 2) is never learnt from.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``spans``, see :func:`identify`.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(documents, train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def keep_known_languages(documents: DataFrame, min_score: float = 0.3, stored: bool = False) -> DataFrame:
    """``documents`` without those that have no letter, or in which no language stands out.

    The latter score less than ``min_score``: their letters are spread over several languages, as in lists of names or
    foreign words, or fit two languages equally badly. The languages are learnt from the documents' own ``lang`` column; if
    it names none, all with a letter stay. Each row is judged by its own text; the columns stay as they are. To tell rows apart, ``documents`` are
    copied first, unless they are ``stored``: a table just as ``spark.read.parquet`` opened it.
    """
    rows = stored_rows(documents) if stored else numbered(documents, "numbered-documents")
    rows = rows.where(F.col("document.text").rlike(r"\p{L}"))
    texts = rows.select(F.col("row").alias("doc_id"), "document.text", "document.lang")
    model = train(texts)
    if not model.languages:
        return rows.select("document.*")
    bad = identify(texts, model).where(F.col("score") < min_score).select(F.col("doc_id").alias("row"))
    return without_rows(rows, bad, "unknown-languages").select("document.*")
