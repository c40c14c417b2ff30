"""Toxicity of texts whose words may be disguised by look-alike characters, spacing and repetition."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import staged

#: Letters that a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
              "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: Log probabilities of the channel: a look-alike, a character put in between, a repeated letter, a space put in.
SWAPPED, PUT_IN, REPEATED, SPACED = math.log(0.3), math.log(0.0005), math.log(0.3), math.log(0.3)

#: Character classes of the language model: 0 for all but letters, a to z, and other letters.
CLASSES, ORDER = 28, 4
#: Labelled documents that the scorer learns from at most, those with the smallest hashes.
SAMPLE = 10_000
FEATURES = 1 << 22
KEPT = 400_000

_SPACED_OUT = re.compile(r"(?<!\S)\S(?:\s+\S){2,}(?!\S)")
#: Short groups of letters in a row, of which a word may be made up; and how many groups one word is looked for in.
_GROUPS, MOST_GROUPS = re.compile(r"(?<!\S)[^\W\d_]{1,3}(?:\s+[^\W\d_]{1,3})+(?!\S)"), 6
_NOTHING: frozenset[int] = frozenset()
#: How many letters of a word's beginning are a feature, and the checksum that keeps it apart from whole words.
_STARTS = tuple((size, crc32(str(size).encode())) for size in (4, 5))
_TRIPLE, _DOUBLE = re.compile(r"(.)\1\1"), re.compile(r"(.)\1")
#: Symbols around a word, but for one look-alike right before it.
_BEFORE, _AFTER = re.compile(r"[\W_]*?(?=[$@!|(]?\w)"), re.compile(r"[\W_]+$")


def char_classes() -> np.ndarray:
    """Class of each code point below 0x250; the last entry stands for all others."""
    table = np.array([CLASSES - 1 if chr(c).isalpha() else 0 for c in range(0x250)] + [CLASSES - 1], np.int32)
    for c in range(26):
        table[97 + c] = table[65 + c] = c + 1
    return table


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each run of ``ORDER`` character classes occurs in all texts of ``docs``.

    Each task adds up its texts; the number of different runs is fixed, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = char_classes(), np.zeros(CLASSES ** ORDER, np.int64)
        for batch in batches:
            for text in batch.column(0):
                points = np.frombuffer(f" {text.as_py()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
                for at in range(0, len(points), 1 << 22):
                    kinds = table[np.minimum(points[at:at + (1 << 22) + ORDER - 1], 0x250)]
                    n = max(0, len(kinds) - ORDER + 1)
                    code = np.zeros(n, np.int32)
                    for k in range(ORDER):
                        code = code * CLASSES + kinds[k:k + n]
                    if n > 1 << 16:
                        total += np.bincount(code, minlength=len(total))
                    else:
                        np.add.at(total, code, 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    rows = (docs.select("text").where("text IS NOT NULL").mapInArrow(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(CLASSES ** ORDER)
    counts[rows["gram"].to_numpy(np.int64)] = rows["n"]
    return counts


def log_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a character class after the ones before it; thin counts lean on shorter contexts."""
    chance = np.full(CLASSES, 1 / CLASSES)
    for order in range(1, ORDER + 1):
        own = counts.reshape(-1, CLASSES ** order).sum(axis=0).reshape(-1, CLASSES)
        shorter = np.tile(chance.reshape(-1, CLASSES), (own.shape[0] // max(1, chance.size // CLASSES), 1))
        chance = (own + 5 * shorter) / (own.sum(axis=1, keepdims=True) + 5)
    return np.log(chance).astype(np.float32).reshape(-1)


class Restorer:
    """Restores disguised words under a character language model."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.context = CLASSES ** (ORDER - 1)

    def options(self, text: str) -> Iterator[list[tuple[int, float]]]:
        """The lattice: for each character what it may have been, as (class, log probability); -1: nothing."""
        before = ""
        for c in text:
            if "a" <= c <= "z":
                yield [(ord(c) - 96, 0.0)] + [(-1, REPEATED)] * (c == before)
            elif c == " ":
                yield [(0, 0.0), (-1, SPACED)]
            elif c.isalpha():
                yield [(CLASSES - 1, 0.0)]
            else:
                yield [*((ord(x) - 96, SWAPPED) for x in LOOKALIKES.get(c, "")), (-1, PUT_IN)]
            before = c

    def restore(self, text: str) -> list[str]:
        """The likeliest words behind ``text`` (lower case), by Viterbi over the last characters restored."""
        paths: dict[int, tuple[float, str]] = {0: (0.0, "")}
        letters = " abcdefghijklmnopqrstuvwxyz"
        for c, choices in zip([*text, " "], [*self.options(text), [(0, 0.0)]], strict=True):
            best: dict[int, tuple[float, str]] = {}
            for state, (score, done) in paths.items():
                for kind, channel in choices:
                    if kind < 0:
                        to, value, out = state, score + channel, done
                    else:
                        code = state * CLASSES + kind
                        to, value = code % self.context, score + channel + float(self.model[code])
                        out = done + (letters[kind] if kind < 27 else c)
                    if to not in best or value > best[to][0]:
                        best[to] = (value, out)
            paths = best
        return max(paths.values())[1].split()


class Features(dict):
    """Feature numbers of each word as written: of the restored word, and of its first four and five letters.

    While scoring, only ``wanted`` features count.  Words with a doubled letter, and short groups of letters in a row, are
    ordinary most of the time; they are restored too where that may lead to a wanted feature.
    """

    def __init__(self, restorer: Restorer, wanted: dict[int, float] | None = None):
        super().__init__()
        self.restorer, self.wanted, self.joined = restorer, wanted, {}

    def of_word(self, word: str) -> set[int]:
        found = {crc32(word.encode("utf-8", "surrogatepass")) % FEATURES}
        for size, start in _STARTS:
            if len(word) > size:
                found.add(crc32(word[:size].encode("utf-8", "surrogatepass"), start) % FEATURES)
        return found if self.wanted is None else found & self.wanted.keys()

    def may_hide(self, word: str) -> bool:
        """Whether ``word`` without some of its repeated letters has a wanted feature."""
        forms = {""}
        for i, c in enumerate(word):
            forms = {f + c for f in forms} | (forms if i and c == word[i - 1] and len(forms) < 16 else set())
        return any(map(self.of_word, forms))

    def __missing__(self, word: str) -> frozenset[int]:
        core = word if word.isalpha() and word.islower() else _BEFORE.sub("", _AFTER.sub("", word.lower()), count=1)
        doubled = _DOUBLE.search(core)
        plain = core.isalpha() and not (doubled and _TRIPLE.search(core))
        disguised = not plain and any(c.isalpha() for c in core)
        found = set().union(*map(self.of_word, self.restorer.restore(core))) if disguised else self.of_word(core)
        if self.wanted is not None and plain and doubled and self.may_hide(core):
            found.update(*map(self.of_word, self.restorer.restore(core)))
        self[word] = frozenset(found) if found else _NOTHING
        return self[word]

    def of_groups(self, run: str) -> set[int]:
        """Features of words that short groups of letters make up together, if the language model joins them too."""
        groups, found = run.lower().split(), set()
        for i in range(len(groups) - 1):
            for j in range(i + 2, min(len(groups), i + MOST_GROUPS) + 1):
                part = " ".join(groups[i:j])
                if part not in self.joined:
                    word = part.replace(" ", "")
                    hidden = crc32(word.encode("utf-8", "surrogatepass")) % FEATURES in self.wanted
                    self.joined[part] = self[word] if hidden and self.restorer.restore(part) == [word] else frozenset()
                found |= self.joined[part]
        return found

    def of_text(self, text: str | None) -> set[int]:
        """Features of the whole text.  Runs of single characters count both as they are and joined."""
        if len(self) + len(self.joined) > KEPT:
            self.clear()
            self.joined.clear()
        text = text or ""
        found = set().union(*map(self.__getitem__, set(text.split())))
        for run in _SPACED_OUT.findall(text):
            for word in ["".join(run.split()), *self.restorer.restore(" ".join(run.lower().split()))]:
                found |= self[word]
        if self.wanted:
            for run in _GROUPS.findall(text):
                found |= self.of_groups(run)
        return found


def fit_scorer(rows: list[np.ndarray], labels: np.ndarray, rounds: int = 300) -> tuple[dict[int, float], float]:
    """Weights by feature and the intercept of a logistic regression.

    Only features count that occur in three documents and clearly more often, or less, with one label (four standard
    deviations).  Without both labels among the documents, every text gets the share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 2)
    bias, names = math.log(share / (1 - share)), np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    found, column, n = np.unique(names, return_inverse=True, return_counts=True)
    ones = np.bincount(column, labels[owner], len(found))
    clear = (n >= 3) & (np.abs(ones - n * share) >= 4 * np.sqrt(n * share * (1 - share)))
    use = clear[column]
    place = np.cumsum(clear) - 1
    column, owner, weights = place[column[use]], owner[use], np.zeros(int(clear.sum()))
    if not len(weights) or labels.min() == labels.max():
        return {}, bias
    slopes, bias_slope = np.full(len(weights), 1e-8), 1e-8
    for _ in range(rounds):
        miss = 1 / (1 + np.exp(-bias - np.bincount(owner, weights[column], len(rows)))) - labels
        slope, down = np.bincount(column, miss[owner], len(weights)) + 0.1 * weights, miss.sum()
        slopes, bias_slope = slopes + slope ** 2, bias_slope + down ** 2
        weights, bias = weights - 0.5 * slope / np.sqrt(slopes), bias - 0.5 * down / math.sqrt(bias_slope)
    return dict(zip(found[clear].tolist(), weights.tolist(), strict=True)), bias


def toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, sample: int = SAMPLE) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs(doc_id, text)``.

    ``labels(doc_id, toxic)`` marks toxic documents with 1.  Ids whose CRC-32 is divisible by ``folds`` are held out;
    the scorer learns from at most ``sample`` of the other labelled ones, the language model from all texts.  Disguised words are
    restored before they are scored.  Null and empty texts get the score of a text without features.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0
    restorer = Restorer(log_model(gram_counts(docs)))
    chosen = staged(labels.where(~held_out & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
                    .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample), "labelled-sample")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Features(restorer)
        for rows in batches:
            yield pd.DataFrame({"toxic": rows["toxic"], "found": [sorted(known.of_text(t)) for t in rows["text"]]})

    # The sample has a fixed size, so it may go to all executors, and its features to the driver.
    learnt = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
              .mapInPandas(features, "toxic double, found array<int>").toPandas())
    weights, bias = fit_scorer([np.asarray(r, np.int64) for r in learnt["found"]], learnt["toxic"].to_numpy(np.float64))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Features(restorer, weights)
        for texts in batches:
            yield pd.Series([1 / (1 + math.exp(-max(-500.0, bias + sum(weights[f] for f in known.of_text(t)))))
                             for t in texts], dtype="float64")

    return (docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .select("*", (F.col("score") >= 0.5).cast("int").alias("predicted")))
