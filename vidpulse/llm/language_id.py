"""Language identification by character language models with Kneser-Ney smoothing.

Each language gets an interpolated Kneser-Ney model of its letters. A text belongs to the language
whose model needs the fewest bits per letter for it. If even the best model needs many more bits
than it did for texts of known language, the text is in none of them and is rejected.

The counts come from every labelled text. The models are then one set of sorted arrays: letter
sequences as numbers, each with its log-probability in every language, so that a letter costs one
search, however many languages there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import saved, text_or_empty

ORDER = 4
#: So many letter sequences of each length the models keep, over all languages. This bounds the models,
#: which every task holds. Each language has a share of its own; what it doesn't need goes to the others.
#: The rarest sequences of a language that needs more back off to shorter ones, as unseen ones do.
MAX_GRAMS = 1_000_000
UNKNOWN = "und"
#: Bits per letter above the calibrated limit from which a text is rejected.
MARGIN = 2.0
#: Limits are set apart for texts of up to so many letters, since short texts vary more.
LENGTHS = (8, 32, 128, 512)
#: Letters that are worked on at once, to bound memory; longer texts go piece by piece.
PIECE = 1 << 19
_BITS = np.uint64(16)


@cache
def _folded() -> np.ndarray:
    """For each code point: its lower-case letter (its last 16 bits), 32 for what is no letter,
    and 0, which marks the start of a text, for itself."""
    table = np.full(0x110000, 32, np.uint16)
    for c in range(1, 0x110000):
        if (ch := chr(c)).isalpha():
            table[c] = ord(ch.lower()[0]) & 0xFFFF
    table[0] = 0
    return table


def letter_grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every sequence of ``ORDER`` letters, with the index of its text, in groups of bounded size.

    Case is ignored, and what stands between words counts as one space."""
    pieces: list[tuple[int, str]] = []
    size = 0
    lead = "\0" * (ORDER - 1)
    for i, text in enumerate(texts):
        for at in range(0, len(text), PIECE):
            # A piece begins with the letters before it, the first with marks of the start.
            pieces.append((i, (lead + text[:PIECE]) if at == 0 else text[at - ORDER + 1:at + PIECE]))
            size += len(pieces[-1][1])
            if size >= PIECE:
                yield _grams(pieces)
                pieces, size = [], 0
    if pieces:
        yield _grams(pieces)


def _grams(pieces: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
    letters = _folded()[np.frombuffer("".join(t for _, t in pieces).encode("utf-32-le", "surrogatepass"), np.uint32)]
    part = np.repeat(np.arange(len(pieces)), [len(t) for _, t in pieces])
    once = np.r_[True, (letters[1:] != 32) | (letters[:-1] != 32) | (part[1:] != part[:-1])]
    letters, part = letters[once].astype(np.uint64), part[once]
    gram = np.zeros(max(0, len(letters) - ORDER + 1), np.uint64)
    for k in range(ORDER):
        gram = gram << _BITS | letters[k:k + len(gram)]
    inside = part[ORDER - 1:] == part[:len(gram)]
    return np.array([i for i, _ in pieces], np.int64)[part[:len(gram)][inside]], gram[inside]


def count_grams(labelled: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all rows of ``labelled`` (``lang`` and ``text``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for _, gram in letter_grams(list(rows["text"])):
                    new = np.unique(gram, return_counts=True)
                    old = held.get(lang, (new[0][:0], new[1][:0]))
                    both, at = np.unique(np.r_[old[0], new[0]], return_inverse=True)
                    held[lang] = both, np.bincount(at, np.r_[old[1], new[1]], len(both)).astype(np.int64)
                    if len(both) > MAX_GRAMS:
                        yield pd.DataFrame({"lang": lang, "gram": both.view(np.int64), "n": held.pop(lang)[1]})
        for lang, (gram, n) in held.items():
            yield pd.DataFrame({"lang": lang, "gram": gram.view(np.int64), "n": n})

    rows = labelled.select(F.col("lang").cast("string").alias("lang"), text_or_empty(F.col("text")).alias("text"))
    return (rows.mapInPandas(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def with_shorter(counts: DataFrame) -> DataFrame:
    """``lang, length, gram, n, times`` of all sequences of up to ``ORDER`` letters, from ``counts`` of the longest.

    ``times`` is how often a sequence occurs. ``n`` is what its model counts: the same for the longest
    ones, and for shorter ones how many different letters precede them."""
    level = counts.select("lang", F.lit(ORDER).alias("length"), "gram", "n", F.col("n").alias("times"))
    levels = level
    for length in range(ORDER - 1, 0, -1):
        end = F.col("gram").bitwiseAND(F.lit((1 << 16 * length) - 1))
        level = level.groupBy("lang", end.alias("gram")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("times").alias("times")).select(
            "lang", F.lit(length).alias("length"), "gram", "n", "times")
        levels = levels.union(level)
    return levels


class Counts(NamedTuple):
    #: What is taken off each count, by language and length of sequence.
    discounts: dict[tuple[str, int], float]
    #: The number of different letters in all languages.
    letters: int
    #: ``lang, length, gram, n`` of the sequences to keep, and ``total``, the sum of ``n`` over all
    #: sequences with the same letters but the last.
    kept: pd.DataFrame


def frequent_grams(levels: DataFrame, most: int = MAX_GRAMS) -> Counts:
    """The most frequent sequences of each language, about ``most`` of each length over all languages.

    Discounts and totals come from all sequences, so they don't depend on what is kept. The end of
    a sequence is at least as frequent as the sequence, so it is kept too. The least frequency comes from a
    histogram with a few hundred steps for each language, without sorting."""
    step = F.floor(F.log2("times") * 8)
    steps = levels.groupBy("lang", "length", step.alias("step")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("n") == 1).alias("once"),
        F.count_if(F.col("n") == 2).alias("twice")).toPandas()
    sums = steps.groupby(["lang", "length"])[["rows", "once", "twice"]].sum()
    discounts = (sums["once"] / (sums["once"] + 2 * sums["twice"]).clip(lower=1)).clip(0.1, 0.9).to_dict()
    needs = sums["rows"].groupby("lang").max().sort_values()
    least, left = [], most
    for i, (lang, need) in enumerate(needs.items()):
        share = min(need, left // (len(needs) - i))
        left -= share
        own = steps[steps["lang"] == lang].sort_values("step", ascending=False)
        over = own["step"][own.groupby("length")["rows"].cumsum() > share]
        # The most frequent letters always stay, so that no language is lost.
        least.append((lang, int(min(over.max() + 1, own["step"].max())) if len(over) else 0))
    context = F.shiftrightunsigned("gram", 16).alias("context")
    totals = levels.groupBy("lang", "length", context).agg(F.sum("n").alias("total"))
    limits = levels.sparkSession.createDataFrame(least, "lang string, least long")
    kept = (levels.join(F.broadcast(limits), "lang").where(step >= F.col("least"))
            .select("lang", "length", "gram", "n", context).join(totals, ["lang", "length", "context"]))
    return Counts(discounts, levels.where("length = 1").select("gram").distinct().count(),
                  kept.select("lang", "length", "gram", "n", "total").toArrow().to_pandas())


class Models(NamedTuple):
    languages: list[str]
    #: By length of sequence, from 1 to ``ORDER`` at most: sorted sequences, and their log2-probabilities in
    #: every language.
    grams: list[np.ndarray]
    logs: list[np.ndarray]
    #: By length of context, from 1: sorted contexts, and what backing off from them costs.
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    unseen: float


def _last(length: int) -> np.uint64:
    """The bits of the last ``length`` letters."""
    return np.uint64((1 << 16 * length) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def fit_models(counts: Counts) -> Models:
    """Interpolated Kneser-Ney models. The share of sequences that are not kept goes to backing off."""
    languages = sorted({lang for lang, _ in counts.discounts})
    letters = counts.letters + 1
    parts = dict(list(counts.kept.groupby(["lang", "length"])))
    own = []
    for lang in languages:
        lower, model = None, []
        for length in range(1, ORDER + 1):
            rows = parts.get((lang, length), counts.kept[:0])
            gram = rows["gram"].to_numpy().view(np.uint64)
            order = np.argsort(gram)
            gram, n, total = gram[order], rows["n"].to_numpy()[order], rows["total"].to_numpy()[order]
            discount = counts.discounts.get((lang, length), 0.9)
            context, first, at = np.unique(gram >> _BITS, return_index=True, return_inverse=True)
            lost = total[first] - np.bincount(at, n, len(context))
            backoff = (lost + discount * np.bincount(at, minlength=len(context))) / total[first]
            shorter = np.full(len(gram), 1 / letters)
            if lower is not None:
                shorter = lower[1][np.searchsorted(lower[0], gram & _last(length - 1))]
            p = (n - discount) / total + backoff[at] * shorter
            lower = gram, p
            model.append((gram, np.log2(p), context, np.log2(backoff)))
        own.append(model)

    grams, logs, contexts, backoffs = [], [], [], []
    unseen = -float(np.log2(letters))
    for k in range(ORDER):
        context = np.unique(np.concatenate([m[k][2] for m in own]))
        if not len(context):
            break  # no language keeps sequences of this length, or longer ones
        cost = np.zeros((len(context), len(own)), np.float32)
        for i, m in enumerate(own):
            cost[np.searchsorted(context, m[k][2]), i] = m[k][3]
        contexts.append(context)
        backoffs.append(cost)
        gram = np.unique(np.concatenate([m[k][0] for m in own]))
        # What a language has not seen, it backs off for.
        table = _backed_off(gram, k, grams, logs, contexts, backoffs, len(own), unseen)
        for i, m in enumerate(own):
            table[np.searchsorted(gram, m[k][0]), i] = m[k][1]
        grams.append(gram)
        logs.append(table)
    return Models(languages, grams, logs, contexts, backoffs, unseen)


def _backed_off(gram, k, grams, logs, contexts, backoffs, n, unseen) -> np.ndarray:
    """Log-probabilities by the models of up to ``k`` letters, for sequences of ``k + 1``."""
    at, known = _find(contexts[k], gram >> _BITS)
    cost = np.where(known[:, None], backoffs[k][at], np.float32(0))
    if k == 0:
        return cost + np.float32(unseen)
    return cost + _look_up(gram & _last(k), k - 1, grams, logs, contexts, backoffs, n, unseen)


def _look_up(gram, k, grams, logs, contexts, backoffs, n, unseen) -> np.ndarray:
    at, known = _find(grams[k], gram)
    out = logs[k][at]
    if not known.all():
        out[~known] = _backed_off(gram[~known], k, grams, logs, contexts, backoffs, n, unseen)
    return out


def bits_per_letter(texts: list[str], models: Models) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy of each text in each language, and the number of its letters and gaps."""
    bits = np.zeros((len(texts), len(models.languages)))
    size = np.zeros(len(texts), np.int64)
    for owner, gram in letter_grams(texts):
        if len(gram):
            longest = len(models.grams)
            logs = _look_up(gram & _last(longest), longest - 1, *models[1:5], len(models.languages), models.unseen)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            bits[owner[first]] -= np.add.reduceat(logs, first, axis=0, dtype=np.float64)
            size += np.bincount(owner, minlength=len(texts))
    return bits / np.maximum(size, 1)[:, None], size


def _score(docs: DataFrame, models: Broadcast) -> DataFrame:
    """``doc_id, lang_pred, score, bits, letters`` of each row."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = models.value
        for batch in batches:
            if batch.empty:
                continue
            texts = list(batch["text"])
            bits, size = bits_per_letter(texts, m)
            best = bits.argmin(axis=1)
            low = bits.min(axis=1)
            # Letters of one text are not independent; 50 of them decide as well as more do.
            odds = np.exp2(-(bits - low[:, None]) * np.minimum(size, 50)[:, None])
            worded = np.array([any(c.isalpha() for c in t) for t in texts])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "lang_pred": np.where(worded, np.array(m.languages, object)[best], UNKNOWN),
                "score": np.where(worded, 1 / odds.sum(axis=1), 0.0), "bits": np.where(worded, low, 0.0),
                "letters": np.where(worded, size, 0)})

    rows = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    return rows.mapInPandas(score, f"doc_id {id_type}, lang_pred string, score double, bits double, letters long")


def _length_class(letters):
    return sum((letters > n).cast("int") for n in LENGTHS)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of every document, learned from ``labelled`` (``doc_id, text, lang``).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Rows without a ``lang`` teach nothing.
    Returns a row per input row: ``doc_id``; ``lang_pred``, one of the learned languages, or
    ``und`` if the text is null or has no letter, or if nothing could be learned; ``score``, how
    clearly it beats the others, from 0 to 1; ``bits`` per letter; and ``accepted``, false for ``und``
    and for texts that fit no learned language.
    """
    labelled = labelled.where("lang is not null")
    counts = frequent_grams(saved(with_shorter(saved(count_grams(labelled)))))
    if not counts.discounts:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(0.0).alias("bits"), F.lit(False).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(fit_models(counts))
    # Calibration: the most bits that texts of known language needed, by length.
    limits = (_score(labelled, shared).where("letters > 0").groupBy(_length_class(F.col("letters")).alias("long"))
              .agg(F.percentile_approx("bits", 0.999).alias("limit")).collect())
    known = {r["long"]: r["limit"] for r in limits}
    # A length that no labelled text has takes the limit of the next shorter one.
    limit, at = [], max(known.values(), default=0.0)
    for k in range(len(LENGTHS) + 1):
        at = known.get(k, at)
        limit.append(F.lit(float(at + MARGIN)))
    scored = _score(docs, shared)
    fits = F.col("bits") <= F.get(F.array(*limit), _length_class(F.col("letters")))
    return scored.select("doc_id", "lang_pred", "score", "bits", ((F.col("lang_pred") != UNKNOWN) & fits).alias("accepted"))


def learning_rows(docs: DataFrame) -> DataFrame:
    """The documents that models may learn from; a third, by ``doc_id``, is held out."""
    return docs.where(~held_out(docs["doc_id"]))


def held_out(doc_id):
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose language is known. Rows that share a ``doc_id``
    stay if any of them does. All stay if no document has a ``lang`` to learn from."""
    labelled = learning_rows(docs)
    if labelled.where("lang is not null").isEmpty():
        return docs
    kept = identify_languages(docs, labelled).where("accepted").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")
