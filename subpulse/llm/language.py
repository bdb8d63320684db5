"""Language identification of words by a linear-chain conditional random field.

A word's features are its affixes, its letter n-grams and the word itself (the lexicon), hashed into one weight table.
Learned transitions carry the language from word to word, so that short shared words follow their neighbours and a
text may switch languages.  Forward-backward gives every word a probability for each language; a text's languages are
the means over its words.

The model is fitted on a bounded sample of labelled texts on Spark's driver and applied to whole texts in the tasks.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subpulse.llm.tables import row_place, table, text_slices

#: A word, or a piece of a longer run of letters, as scripts without spaces have them.
WORD = re.compile(r"[^\W\d_]{1,24}")
#: The characters of WORD for Spark's own functions.
LETTER = r"[\p{L}\p{Nl}\p{No}]"
UNKNOWN = "und"
TABLE_BITS = 17
TABLE_SIZE = 1 << TABLE_BITS
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Equally likely outcomes when a text is drawn for the sample.
DRAWS = 1 << 30
#: Distinct words whose scores a worker remembers before it starts anew.
REMEMBERED = 300_000


def _hashed(*letters: np.ndarray) -> np.ndarray:
    """Hashes of strings that are given letter by letter."""
    found = np.full(len(letters[0]), len(letters), np.uint64)
    for letter in letters:
        found = (found ^ letter) * MIX
        found ^= found >> np.uint64(32)
    return found * MIX


def joined_features(words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The features of one or more words, one word after another, and how many each word has.

    A word has itself, its first and last three letters, its trigrams with both edges, and its single letters beyond
    a to z.  Each is a row of the weight table.
    """
    letters = np.frombuffer(f"<{'><'.join(words)}>".lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts, ends = np.flatnonzero(letters == ord("<")), np.flatnonzero(letters == ord(">"))
    place = np.arange(len(letters)) - np.repeat(starts, ends - starts + 1)
    # Every letter has room for two features; the edges of a word hold those of the whole word.
    names, used = np.zeros((len(letters), 2), np.uint64), np.ones((len(letters), 2), bool)
    names[1:-1, 0] = _hashed(letters[:-2], letters[1:-1], letters[2:])
    names[:, 1], used[:, 1] = _hashed(letters), letters > ord("z")
    names[starts, 0] = np.add.reduceat(_hashed(letters, place.astype(np.uint64)), starts)
    names[starts, 1], used[starts, 1] = _hashed(*(letters[np.minimum(starts + i, ends)] for i in range(4))), True
    names[ends, 0] = _hashed(*(letters[np.maximum(ends - i, starts)] for i in range(4)))
    return (names[used] >> np.uint64(64 - TABLE_BITS)).astype(np.int64), np.add.reduceat(used.sum(1), starts)


def summed(weights: np.ndarray, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Language scores of words with these joined features."""
    return np.add.reduceat(weights[features], np.cumsum(sizes) - sizes)


@dataclass
class Chain:
    """Weights of the field: a row of language scores for each feature, transitions, and a memory of scored words."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    scores: dict[str, int] = field(default_factory=dict)
    rows: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "weights": self.weights, "transitions": self.transitions, "scores": {}, "rows": np.zeros((0, len(self.languages)), np.float32)}

    def emissions(self, words: list[str]) -> np.ndarray:
        """Language scores of the words, those of a word not seen lately computed now."""
        if len(self.scores) > REMEMBERED:
            self.scores, self.rows = {}, self.rows[:0]
        if new := [w for w in set(words) if w not in self.scores]:
            held = len(self.scores)
            self.scores.update((w, held + i) for i, w in enumerate(new))
            added = [summed(self.weights, *joined_features(new[i : i + 20_000])) for i in range(0, len(new), 20_000)]
            self.rows = np.concatenate([self.rows.reshape(-1, len(self.languages)), *added]).astype(np.float32)
        return self.rows[np.fromiter(map(self.scores.__getitem__, words), np.int64, len(words))]


def marginals(emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's language probabilities by forward-backward, for many texts side by side.

    emissions holds the words of the texts one after another.  Texts are walked in step, longest first, so each step is
    one small matrix product for all texts that still have words.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right") if len(sizes) else []
    step = np.exp(transitions - transitions.max())
    local = np.exp(emissions - emissions.max(1, keepdims=True))
    ahead = np.empty_like(local)
    now = None
    for t, n in enumerate(active):
        at = starts[:n] + t
        now = local[at] if now is None else now[:n] @ step * local[at]
        now /= now.sum(1, keepdims=True)
        ahead[at] = now
    back = np.ones((len(sizes), len(transitions)), local.dtype)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        now = (back[: active[t]] * local[at]) @ step.T
        now /= now.sum(1, keepdims=True)
        back[: active[t]] = now
        ahead[at - 1] *= now
    return ahead / ahead.sum(1, keepdims=True)


def fit(texts: list[tuple[str, str]], rounds: int = 6, length: int = 48, seed: int = 3) -> Chain:
    """Fit a field on (text, language) pairs by stochastic gradient with per-weight step sizes.

    Training sequences are runs of 4 to `length` words of several texts put end to end, so that transitions between
    languages are learned from examples.  No pairs at all give a field that knows no language.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in texts})
    count = len(languages)
    chain = Chain(languages, np.zeros((TABLE_SIZE, count), np.float32), np.zeros((count, count), np.float32))
    runs: list[tuple[list[str], int]] = []
    for i in rng.permutation(len(texts)):
        words = WORD.findall(texts[i][0])
        while words:
            cut = int(rng.integers(4, length + 1))
            runs.append((words[:cut], languages.index(texts[i][1])))
            words = words[cut:]
    if not runs:
        return chain
    runs = [runs[i] for i in rng.permutation(len(runs))]
    known: dict[str, int] = {}
    words = np.array([known.setdefault(w, len(known)) for run, _ in runs for w in run])
    truth = np.repeat([language for _, language in runs], [len(run) for run, _ in runs])
    features, counts = joined_features(known)
    offsets = np.cumsum(counts) - counts
    lengths = np.array([sum(len(run) for run, _ in runs[i : i + 3]) for i in range(0, len(runs), 3)])
    starts = np.r_[0, np.cumsum(lengths)]
    squares, crossing = np.full_like(chain.weights, 1e-2), np.full_like(chain.transitions, 1e-2)
    for _ in range(rounds):
        for i in range(0, len(lengths), 32):
            part = slice(starts[i], starts[min(i + 32, len(lengths))])
            own, sizes, right = counts[words[part]], lengths[i : i + 32], truth[part]
            rows = features[np.repeat(offsets[words[part]] - np.cumsum(own) + own, own) + np.arange(own.sum())]
            found = marginals(summed(chain.weights, rows, own), sizes, chain.transitions)
            error = -found
            error[np.arange(len(right)), right] += 1
            touched, back = np.unique(rows, return_inverse=True)
            slope = np.zeros((len(touched), count), np.float32)
            np.add.at(slope, back, np.repeat(error, own, axis=0).astype(np.float32))
            squares[touched] += slope**2
            chain.weights[touched] += 0.3 * slope / np.sqrt(squares[touched]) - 1e-5 * chain.weights[touched]
            inner = np.ones(len(right), bool)
            inner[np.cumsum(sizes)[:-1]] = inner[0] = False
            at = np.flatnonzero(inner)
            expected = found[at - 1].T @ found[at]
            seen = np.zeros((count, count))
            np.add.at(seen, (right[at - 1], right[at]), 1)
            slope = ((seen - expected) / len(sizes)).astype(np.float32)
            crossing += slope**2
            chain.transitions += 0.1 * slope / np.sqrt(crossing)
    return chain


def _labelled(batch: pa.RecordBatch, chain: Chain) -> Iterator[tuple[np.ndarray, list[list[str]], np.ndarray, np.ndarray]]:
    """Rows of the batch that have words, the words, where each row's begin, and every word's language probabilities."""
    for start, texts in text_slices(batch):
        split = [WORD.findall(text.decode("utf-8", "replace")) for text in texts]
        lengths = np.array([len(words) for words in split])
        full = np.flatnonzero(lengths)
        if len(full) and chain.languages:
            found = marginals(chain.emissions([w for words in split for w in words]), lengths[full], chain.transitions)
            yield start + full, [split[i] for i in full], np.cumsum(lengths[full]) - lengths[full], found


def predict(docs: DataFrame, chain: Chain, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id column, lang_pred, score (its mean probability over all words) and certainty of every whole text.

    certainty is the mean probability of each word's own most probable language, so it is high for a text in several
    known languages too.  Texts that are null or have no letters are `und` with score and certainty 0; so is everything
    if the field knows no language.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = T.StructType([
        T.StructField(id_column, rows.schema["id"].dataType),
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("certainty", T.DoubleType()),
    ])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.full(batch.num_rows, UNKNOWN, object)
            scores, certainty = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for at, words, starts, found in _labelled(batch, chain):
                sizes = np.array([len(w) for w in words])
                means = np.add.reduceat(found, starts, dtype=np.float64) / sizes[:, None]
                names[at] = np.array(chain.languages, object)[means.argmax(1)]
                scores[at] = means.max(1).clip(0, 1)
                certainty[at] = (np.add.reduceat(found.max(1), starts, dtype=np.float64) / sizes).clip(0, 1)
            yield pa.record_batch([batch.column("id"), pa.array(names, pa.string()), pa.array(scores), pa.array(certainty)], names=kind.names)

    return rows.mapInArrow(label, kind)


def language_runs(docs: DataFrame, chain: Chain, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id column and runs: the stretches of words in one language (`lang`, `words`) of every whole text, in order.

    Each word has its most probable language.  Texts that are null or have no letters have no runs.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    run = T.StructType([T.StructField("lang", T.StringType()), T.StructField("words", T.LongType())])
    kind = T.StructType([T.StructField(id_column, rows.schema["id"].dataType), T.StructField("runs", T.ArrayType(run))])
    run_type = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for at, words, starts, found in _labelled(batch, chain):
                best = found.argmax(1)
                for row, start, text in zip(at, starts, words):
                    own = best[start : start + len(text)]
                    edges = np.r_[0, np.flatnonzero(np.diff(own)) + 1, len(own)]
                    runs[row] = [{"lang": chain.languages[own[a]], "words": int(b - a)} for a, b in itertools.pairwise(edges)]
            yield pa.record_batch([batch.column("id"), pa.array(runs, run_type)], names=kind.names)

    return rows.mapInArrow(label, kind)


def fit_on_sample(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", most_texts: int = 2400, most_chars: int = 600) -> Chain:
    """Fit on a sample of about `most_texts` different labelled texts, an equal share for each language.

    A language with fewer texts gives all it has.  Of a text longer than `most_chars` characters one piece of that length
    is taken, from any place in it.  Hashes of the texts decide both, so the same rows give the same sample however they
    are stored, and a text with many copies counts once.
    """
    text, draw = F.col("text"), F.col("draw")
    rows = labelled.select(labelled[text_column].alias("text"), labelled[lang_column].alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & (text != "")).withColumn("draw", F.xxhash64("text"))
    counts = rows.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts")).collect()
    if not counts:
        return fit([])
    share = most_texts / len(counts)
    limits = F.create_map(*(F.lit(x) for row in counts for x in (row.lang, int(min(1.0, share / row.texts) * DRAWS))))
    start = F.pmod(F.shiftright(draw, 30), F.greatest(F.length(text) - most_chars + 1, F.lit(1))).cast("int") + 1
    chosen = rows.where(F.pmod(draw, F.lit(DRAWS)) < limits[F.col("lang")])
    pieces = chosen.select("lang", "draw", text.substr(start, F.lit(most_chars)).alias("piece")).distinct().collect()
    return fit([(row.piece, row.lang) for row in sorted(pieces)])


def held_out(id_: Column) -> Column:
    """Whether an id belongs to the third that is kept from learning; null ids are neither held out nor learned from."""
    return F.crc32(id_.cast("string").cast("binary")) % 3 == 1


def identify(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Learn from the labelled two thirds of docs, then give every document held_out, lang_pred and score."""
    chain = fit_on_sample(docs.where(~held_out(docs[id_column])), text_column, lang_column)
    return predict(docs, chain, id_column, text_column).select(
        id_column, F.coalesce(held_out(F.col(id_column)), F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def keep_identified(docs: DataFrame, least: float = 0.4, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The documents whose words are recognised with at least that certainty, all their columns unchanged.

    The words may be in different languages.  If no document has a label to learn from, all that have letters stay.
    `docs` must be a table that reads the same way twice, for its rows are known by their position.
    """
    chain = fit_on_sample(docs.where(~held_out(docs[id_column])), text_column, lang_column)
    if not chain.languages:
        return docs.where(docs[text_column].rlike(LETTER))
    rows = docs.select(F.struct("*").alias("doc"), row_place(docs).alias("place"), docs[text_column].alias("text"))
    known = predict(rows, chain, "place").where((F.col("lang_pred") != UNKNOWN) & (F.col("certainty") >= least))
    return rows.join(known.select("place"), "place", "left_semi").select("doc.*")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every row of the `documents` table."""
    return identify(table(spark, folder, "documents"))
