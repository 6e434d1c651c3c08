"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of the characters of its
words, kept as sorted arrays of n-gram hashes. A text goes to the language with
the lowest cross-entropy per character. Documents set aside from fitting tell
how far real text strays from its language's usual cross-entropy; a text that
strays much farther is rejected. A few documents with a wrong label do not
change these limits.

The models are fitted on a sample of about ``sample_chars`` characters per
language, whatever the table's size. Rows without text or language are not
learned from. A text that is null or has no letter gets ``und`` with score 0
and is rejected. If nothing can be learned, every text gets ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.sources.tables import read_table

ORDER = 4
SAMPLE_CHARS = 3_000_000
CALIBRATION_SHARE = 5  # one document in so many calibrates instead of fitting
STANDARD_ERRORS = 4.0  # a text's entropy may exceed the usual one by so many before it counts as straying
USUAL_SHARE = 0.95  # of the calibration texts; the rest may be odd or mislabelled
REJECT_FACTOR = 2.0  # times the farthest that a usual calibration text strays
LEAST_LIMIT = 1.0  # nats a character that no text is rejected for
EVIDENCE_CHARS = 100  # a text's score counts at most so many characters as independent evidence
CACHED_WORDS = 600_000
UNKNOWN = "und"

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def letters(text: str | None) -> list[str]:
    """The words of ``text``: lower-case runs of letters with their combining marks."""
    return _WORD.findall((text or "").lower())


def _gram_hashes(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each character of the space-padded ``words``.

    Returns an array per length 1 to ``order`` (row k - 1), and each character's
    place in its word; place 0 is the space before it.
    """
    codes = np.frombuffer("".join(f" {word} " for word in words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes = np.zeros((order, len(codes)), dtype=np.uint64)
    mixed = (codes + np.uint64(1)) * _FACTOR
    mixed ^= mixed >> np.uint64(29)
    running = np.zeros(len(codes), dtype=np.uint64)
    for k in range(order):
        running[k:] = (running[k:] + mixed[: len(codes) - k]) * _MIX
        running ^= running >> np.uint64(32)
        hashes[k] = running
    return hashes, place


@dataclass
class CharacterModel:
    """One language: log probabilities by n-gram hash and back-off weights by context hash, per order."""

    language: str
    grams: list[np.ndarray]
    log_probs: list[np.ndarray]
    contexts: list[np.ndarray]
    log_weights: list[np.ndarray]
    floor: float
    usual: float = 0.0
    spread: float = 1.0
    limit: float = LEAST_LIMIT

    def position_scores(self, grams: list[tuple[np.ndarray, np.ndarray]], place: np.ndarray) -> np.ndarray:
        """The log probability of every character, zero at place 0.

        ``grams`` holds per length the distinct n-gram hashes and, per position,
        which of them ends there.
        """
        scores = np.where(place > 0, self.floor, 0.0)
        for k, (distinct, which) in enumerate(grams, 1):
            at, known = _find(self.grams[k - 1], distinct)
            seen = np.where(known, _take(self.log_probs[k - 1], at), np.nan)[which]
            if k > 1:
                contexts, ending = grams[k - 2]
                at, known = _find(self.contexts[k - 1], contexts)
                weights = np.where(known, _take(self.log_weights[k - 1], at), 0.0)[np.r_[0, ending[:-1]]]
            else:
                weights = 0.0
            longer = np.where(np.isnan(seen), scores + weights, seen)
            scores = np.where(place >= max(k - 1, 1), longer, scores)
        return scores


def _take(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return values[at] if len(values) else np.zeros(len(at))


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys) if len(table) else np.zeros(len(keys), dtype=bool)


def fit_characters(language: str, counts: dict[str, int], order: int = ORDER) -> CharacterModel:
    """The interpolated Kneser-Ney model of a language's words and their counts."""
    words = list(counts)
    hashes, place = _gram_hashes(words, order)
    weight = np.repeat(np.fromiter(counts.values(), dtype=np.float64), np.fromiter(map(len, words), dtype=np.int64) + 2)
    distinct = []  # per length: hashes, a position that ends each n-gram, and its count
    for k in range(1, order + 1):
        ends = np.flatnonzero(place >= max(k - 1, 1))
        grams, first, group = np.unique(hashes[k - 1, ends], return_index=True, return_inverse=True)
        distinct.append([grams, ends[first], np.bincount(group, weights=weight[ends], minlength=len(grams))])
    for k in range(1, order):  # below the longest, count the characters seen before an n-gram
        grams, ends, counted = distinct[k - 1]
        before, kinds = np.unique(hashes[k - 1, distinct[k][1]], return_counts=True)
        at, known = _find(before, grams)
        inner = known & (place[ends] > k - 1)
        counted[inner] = kinds[at[inner]]
    model = CharacterModel(language, [], [], [], [], float(-np.log(len(distinct[0][0]) + 1)))
    for k, (grams, ends, counted) in enumerate(distinct, 1):
        context = hashes[k - 2, ends - 1] if k > 1 else np.zeros(len(ends), dtype=np.uint64)
        contexts, group, kinds = np.unique(context, return_inverse=True, return_counts=True)
        total = np.bincount(group, weights=counted, minlength=len(contexts))
        once, twice = (counted == 1).sum(), (counted == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        weights = discount * kinds / total
        if k > 1:
            at, _ = _find(model.grams[-1], hashes[k - 2, ends])
            lower = np.exp(model.log_probs[-1][at])
        else:
            lower = np.exp(model.floor)
        probs = np.maximum(counted - discount, 0) / total[group] + weights[group] * lower
        model.grams.append(grams)
        model.log_probs.append(np.log(probs).astype(np.float32))
        model.contexts.append(contexts)
        model.log_weights.append(np.log(weights).astype(np.float32))
    # Below the single characters only the weight of the unseen is left.
    model.floor += float(model.log_weights[0][0]) if len(words) else 0.0
    return model


class LanguageIdentifier:
    """Scores texts with all models, remembering the scores of the words it has met."""

    def __init__(self, models: list[CharacterModel]):
        self.models = models
        self.places: dict[str, int] = {}
        self.scores = np.zeros((0, len(models) + 1))

    def _score(self, tokens: list[str]) -> np.ndarray:
        """Per token, its log probability under each model and the characters scored."""
        found = [_WORD.findall(token) for token in tokens]
        words = [word for words in found for word in words]
        scores = np.zeros((len(tokens), len(self.models) + 1))
        if not words:
            return scores
        owner = np.repeat(np.arange(len(tokens)), np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
        hashes, place = _gram_hashes(words, max(len(m.grams) for m in self.models))
        grams = [np.unique(row, return_inverse=True) for row in hashes]
        token = owner[np.cumsum(place == 0) - 1]
        for k, model in enumerate(self.models):
            scores[:, k] = np.bincount(token, weights=model.position_scores(grams, place), minlength=len(tokens))
        scores[:, -1] = np.bincount(token, weights=place > 0, minlength=len(tokens))
        return scores

    def _remember(self, tokens: set[str]) -> None:
        new = [token for token in tokens if token not in self.places]
        if len(self.places) + len(new) > CACHED_WORDS:
            self.places, self.scores, new = {}, self.scores[:0], list(tokens)
        scored = [self._score(new[start : start + 50_000]) for start in range(0, len(new), 50_000)]
        self.places.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
        self.scores = np.concatenate([self.scores, *scored])

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the cross-entropy under each model and the characters scored (0: no letter)."""
        tokens = [(text or "").lower().split() for text in texts]
        self._remember(set().union(*tokens))
        sums = np.zeros((len(texts), len(self.models) + 1))
        for k, row in enumerate(tokens):
            at = np.fromiter(map(self.places.__getitem__, row), dtype=np.int64, count=len(row))
            sums[k] = self.scores[at].sum(axis=0)
        length = sums[:, -1]
        return -sums[:, :-1] / np.maximum(length, 1)[:, None], length

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Per text the language, a score from 0 to 1, and whether it is rejected."""
        if not self.models:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        entropy, length = self.entropies(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        evidence = np.minimum(length, EVIDENCE_CHARS)[:, None]
        score = 1 / np.exp((lowest[:, None] - entropy) * evidence).sum(axis=1)
        usual, spread, limit = np.array([(m.usual, m.spread, m.limit) for m in self.models]).T
        strays = lowest - usual[best] - STANDARD_ERRORS * spread[best] / np.sqrt(np.maximum(length, 1))
        empty = length == 0
        languages = [UNKNOWN if e else self.models[b].language for b, e in zip(best, empty)]
        return languages, np.where(empty, 0.0, score), empty | (strays > limit[best])


def _fit_language(rows: pd.DataFrame, order: int) -> CharacterModel:
    """Fit on most of a language's sampled texts and calibrate on the rest."""
    texts = rows.sort_values(["pick", "text"])["text"].tolist()
    held, used = texts[::CALIBRATION_SHARE], [t for k, t in enumerate(texts) if k % CALIBRATION_SHARE]
    counts: dict[str, int] = {}
    for text in used or held:
        for word in letters(text):
            counts[word] = counts.get(word, 0) + 1
    model = fit_characters(str(rows["lang"].iloc[0]), counts, order)
    entropy, length = LanguageIdentifier([model]).entropies(held)
    entropy, length = entropy[length > 0, 0], length[length > 0]
    if len(entropy) > 1:
        model.usual = float(np.median(entropy))
        # Two thirds of normally distributed values lie within one standard deviation.
        model.spread = float(np.quantile(np.abs(entropy - model.usual) * np.sqrt(length), 0.6827, method="lower"))
        strays = entropy - model.usual - STANDARD_ERRORS * model.spread / np.sqrt(length)
        model.limit = max(LEAST_LIMIT, REJECT_FACTOR * float(np.quantile(strays, USUAL_SHARE, method="lower")))
    return model


def train(
    documents: DataFrame, text: str = "text", lang: str = "lang", order: int = ORDER, sample_chars: int = SAMPLE_CHARS
) -> list[CharacterModel]:
    """A model for each language among the labelled ``documents``.

    A hash of the text picks the sample, so copies are picked together and
    count once.
    """
    import pickle

    labelled = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    pick = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sizes = labelled.groupBy("lang").agg(F.sum(F.length("text")).alias("chars"), F.min(pick).alias("least"))
    sample = (
        labelled.join(F.broadcast(sizes), "lang")  # one row per language
        .select("lang", "text", "chars", "least", pick.alias("pick"))
        # A language of few, long texts keeps at least one.
        .where((F.col("pick") < F.lit(float(sample_chars)) / F.col("chars")) | (F.col("pick") == F.col("least")))
        .dropDuplicates(["lang", "text"])
    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"model": [pickle.dumps(_fit_language(rows, order))]})

    fitted = sample.groupBy("lang").applyInPandas(fit, "model binary").collect()
    return sorted((pickle.loads(row["model"]) for row in fitted), key=lambda m: m.language)


def identify(spark: SparkSession, models: list[CharacterModel], text: Column) -> Column:
    """A struct column: ``lang`` predicted for ``text``, its ``score``, and whether it is ``rejected``."""
    # Workers keep the broadcast object between tasks, and with it the words it has met.
    shared = spark.sparkContext.broadcast(LanguageIdentifier(models))

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        found = shared.value.identify(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["lang", "score", "rejected"])

    return predict(text)


def keep_known_languages(spark: SparkSession, documents: DataFrame, models: list[CharacterModel]) -> DataFrame:
    """The documents whose language is recognised."""
    judged = documents.withColumn("_found", identify(spark, models, F.col("text")))
    return judged.where(~F.col("_found.rejected")).select(documents.columns)


def run_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language; a third of the documents is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    models = train(documents.where(~held_out))
    judged = documents.select("doc_id", held_out.alias("held_out"), identify(spark, models, F.col("text")).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
