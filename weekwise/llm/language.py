"""Language identification for whole texts, also of mixed languages.

A word's script leaves only the languages written in it. Each of those scores
the word by its three-letter runs, and the Viterbi algorithm finds the
labelling of all words with the best total score, where each change of
language costs a penalty. A text's language is the one with most words.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.llm.tables import documents, pieces

#: First and last code point, and script.
SCRIPTS = [
    (0x0041, 0x024F, "Latin"), (0x0370, 0x03FF, "Greek"), (0x0400, 0x052F, "Cyrillic"),
    (0x0530, 0x058F, "Armenian"), (0x0590, 0x05FF, "Hebrew"), (0x0600, 0x06FF, "Arabic"),
    (0x0750, 0x077F, "Arabic"), (0x0900, 0x097F, "Devanagari"), (0x0980, 0x09FF, "Bengali"),
    (0x0B80, 0x0BFF, "Tamil"), (0x0E00, 0x0E7F, "Thai"), (0x10A0, 0x10FF, "Georgian"),
    (0x1100, 0x11FF, "Hangul"), (0x1E00, 0x1EFF, "Latin"), (0x1F00, 0x1FFF, "Greek"),
    (0x3040, 0x30FF, "Kana"), (0x3400, 0x4DBF, "Han"), (0x4E00, 0x9FFF, "Han"),
    (0xAC00, 0xD7AF, "Hangul"), (0x20000, 0x323AF, "Han"),
]
NAMES = ["other", *dict.fromkeys(name for _, _, name in SCRIPTS)]
BUCKETS = 1 << 16
#: Bytes of text whose features are held at a time, and whose words are
#: labelled at a time.
CHUNK = 1 << 18
GROUP = 1 << 22
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point its script's number, or -1 if it is no letter."""
    table = np.full(0x110000, -1, dtype=np.int8)
    table[[c for c in range(0x110000) if chr(c).isalpha()]] = 0
    for first, last, name in SCRIPTS:
        part = table[first:last + 1]
        part[part == 0] = NAMES.index(name)
    return table


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of ``texts``: where each one's features start, its script,
    how many words each text has, and the features of all words in a row.
    A feature is the bucket of a run of three letters; a blank before and
    after the word counts as a letter."""
    raw = [t.lower() for t in texts]
    codes = np.frombuffer(("\0".join(raw) + "\0").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    script = _letters()[codes]
    letter = script >= 0
    before = np.concatenate(([False], letter[:-1]))
    starts = np.flatnonzero(letter & ~before)
    ends = np.cumsum([len(t) + 1 for t in raw])
    words = np.diff(np.searchsorted(starts, ends), prepend=0)
    used = np.flatnonzero(letter | before)
    kept = np.where(letter, codes, 0).astype(np.uint64)
    one = np.concatenate(([0], kept[:-1])).astype(np.uint64)
    two = np.where(one > 0, np.concatenate(([0, 0], kept[:-2]))[:len(kept)], 0).astype(np.uint64)
    mixed = (kept[used] * np.uint64(0x9E3779B97F4A7C15) ^ one[used] * np.uint64(0xC2B2AE3D27D4EB4F)
             ^ two[used] * np.uint64(0x165667B19E3779F9))
    mixed ^= mixed >> np.uint64(29)
    grams = (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)
    return np.searchsorted(used, starts), script[starts], words, grams


def _best_path(scores: np.ndarray, words: np.ndarray, penalty: float) -> np.ndarray:
    """The best labels of each text's words; all texts advance together."""
    order = np.argsort(-words, kind="stable")
    first = (np.cumsum(words) - words)[order]
    longest = int(words.max(initial=0))
    alive = np.searchsorted(-words[order], -np.arange(longest), side="left")
    stays, came = np.ones(scores.shape, dtype=bool), np.zeros(len(scores), dtype=np.int16)
    total = np.zeros((len(words), scores.shape[1]))
    for t in range(longest):
        n = alive[t]
        at, now = first[:n] + t, total[:n]
        if t:
            best = now.argmax(axis=1)
            switch = now[np.arange(n), best] - penalty
            stays[at] = now >= switch[:, None]
            came[at] = best
            np.maximum(now, switch[:, None], out=now)
        now += scores[at]
    label, path = total.argmax(axis=1), np.zeros(len(scores), dtype=np.int16)
    for t in range(longest - 1, -1, -1):
        n = alive[t]
        at, now = first[:n] + t, label[:n]
        path[at] = now
        label[:n] = np.where(stays[at, now], now, came[at])
    return path


class LanguageModel:
    """Scores of letter runs per language, and the scripts each is written in."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """``counts``: for each language how often it has each bucket, then how
        many words in each script."""
        self.languages = languages
        grams, scripts = counts[:, :BUCKETS] + 0.1, counts[:, BUCKETS:]
        self.scores = np.ascontiguousarray(
            np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32))
        written = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        written[:, ~written.any(axis=0)] = True
        self.allowed = np.where(written, 0, -1000).T.astype(np.float32)

    def label(self, texts: pa.Array, penalty: float):
        """For each text its number of words, and the language of every word."""
        parts = []
        for piece in pieces(texts, CHUNK):
            starts, script, words, grams = _features(
                [t or "" for t in texts.slice(*piece).to_pylist()])
            scores = (np.add.reduceat(self.scores[grams], starts, axis=0) if len(starts)
                      else np.zeros((0, len(self.languages)), dtype=np.float32))
            parts.append((scores + self.allowed[script], words))
        words = np.concatenate([w for _, w in parts])
        return words, _best_path(np.concatenate([s for s, _ in parts]), words, penalty)


def fit_languages(docs: DataFrame, sample_docs: int = 5000) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``.

    About ``sample_docs`` documents of each language are used, chosen by a hash
    of the text, or all where there are fewer; their features are counted on
    the executors. Rows without text or language teach nothing, and a table
    without others gives a model without languages.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in docs.where("text IS NOT NULL AND lang IS NOT NULL")
             .groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS + len(NAMES))))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, sample_docs / sizes[k])])
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    width = BUCKETS + len(NAMES)

    def count(batches):
        total = np.zeros((len(languages), width), dtype=np.int64)
        for batch in batches:
            names = batch["lang"].to_pylist()
            for name, text in zip(names, batch["text"].to_pylist(), strict=True):
                _, script, _, grams = _features([text])
                own = total[languages.index(name)]
                own[:BUCKETS] += np.bincount(grams, minlength=BUCKETS)
                own[BUCKETS:] += np.bincount(script, minlength=len(NAMES))
        language, feature = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language), pa.array(feature), pa.array(total[language, feature])],
            ["language", "feature", "n"])

    counts = np.zeros((len(languages), width))
    seen = (sample.mapInArrow(count, "language long, feature long, n long")
            .groupBy("language", "feature").agg(F.sum("n").alias("n")).toArrow())
    counts[seen["language"].to_numpy(), seen["feature"].to_numpy()] = seen["n"].to_numpy()
    return LanguageModel(languages, counts)


FOUND = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))])


def _found(model: LanguageModel, texts: pa.Array, penalty: float) -> pa.Array:
    """The result of ``identify`` for some texts."""
    names = pa.array([*model.languages, UNKNOWN])
    kinds = len(model.languages)
    words, path = model.label(texts, penalty)
    doc = np.repeat(np.arange(len(words)), words)
    votes = np.bincount(doc * kinds + path, minlength=len(words) * kinds).reshape(len(words), -1)
    best = np.where(words > 0, votes.argmax(axis=1), kinds)
    first = np.cumsum(words) - words
    new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
    spans = pa.StructArray.from_arrays([
        pa.array((new - first[doc[new]]).astype(np.int32)),
        pa.array((np.append(new[1:], len(path)) - first[doc[new]]).astype(np.int32)),
        names.take(pa.array(path[new].astype(np.int64)))], ["start", "end", "lang"])
    offsets = np.searchsorted(doc[new], np.arange(len(words) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([
        names.take(pa.array(best)), pa.array(votes.max(axis=1) / np.maximum(words, 1)),
        pa.ListArray.from_arrays(pa.array(offsets), spans)], ["lang", "score", "spans"])


def identify(spark: SparkSession, model: LanguageModel, text, penalty: float = 12.0):
    """Column with the language of ``text``, as a struct.

    ``lang`` is the language with most words, or ``und`` for a text that is null
    or has no letter; ``score`` its share of the words (0 for ``und``); ``spans``
    are ranges of words, ``start`` to before ``end``, of one language each.
    Texts are used whole, whatever their length. A model without languages finds
    ``und`` everywhere.
    """
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                        F.array().cast("array<struct<start:int,end:int,lang:string>>").alias("spans"))
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>")
    def label(texts: pa.Array) -> pa.Array:
        parts = [_found(shared.value, texts.slice(*piece), penalty)
                 for piece in pieces(texts, GROUP)]
        return pa.concat_arrays(parts) if parts else pa.array([], FOUND)

    return label.asNondeterministic()(text)  # else a filter on it would label every text twice


def held_out(doc_id):
    """A fifth of all documents, kept apart to measure the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document of the ``documents`` table, by a model
    that has not seen the held-out fifth."""
    docs = documents(spark, tables_dir)
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        identify(spark, model, F.col("text")).alias("_found"))
            .select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score"))
