"""Removing passages that were already seen, wherever they stand in a text.

A text is cut into sentences. From each sentence on, and up to each sentence, the shortest run of
consecutive sentences with enough words is hashed; together these cover a repeated passage to both its ends.
The same run in two places is a repeated passage: the first place keeps it, and everywhere else all
sentences under it go. A passage pasted into the middle of a sentence still starts with a capital
letter, so sentences are also cut before capitals.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import saved, text_or_empty

#: A run has at least so many sentences and words.
MIN_SENTENCES = 2
MIN_WORDS = 20
#: Sentences of so many words are cut into parts.
LONG_SENTENCE = 40
#: About one word in so many ends a part.
PART_WORDS = 4
#: So many letters count as a word in scripts without spaces between words.
WORD_LETTERS = 2
_BREAK = re.compile(r"(?<=[.!?…؟۔।॥။።։])\s+|\s*\n\s*|\s+(?=[A-ZÀ-ÖØ-Þ])"
                    r"|(?<=[。！？｡])(?![」』”’）])\s*|(?<=[。！？｡][」』”’）])\s*")
#: Letters of Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_LETTERS = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_UNSPACED = re.compile(f"[{_LETTERS}]")
_TOKEN = re.compile(rf"[{_LETTERS}]|[^\s{_LETTERS}]+")
_COMMAS = tuple(",;:，、；：،؛")


def _hash(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=8).digest()


def _size(words: list[str], unspaced: bool) -> int:
    """Length in letters of scripts without spaces; any other word counts as ``WORD_LETTERS`` of them."""
    return sum(len(_UNSPACED.findall(w)) or WORD_LETTERS for w in words) if unspaced else WORD_LETTERS * len(words)


def _sentences(text: str, unspaced: bool) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and words of each sentence, or of the parts of a very long one."""
    at = 0
    for cut in (*_BREAK.finditer(text), None):
        end, then = (cut.start(), cut.end()) if cut else (len(text), len(text))
        words = text[at:end].lower().split()
        if _size(words, unspaced) >= LONG_SENTENCE * WORD_LETTERS:
            first = None
            for token in _TOKEN.finditer(text, at, end):
                first = token.start() if first is None else first
                if token[0].endswith(_COMMAS) or zlib.crc32(token[0].lower().encode("utf-8", "replace")) % PART_WORDS == 0:
                    yield first, token.end(), text[first:token.end()].lower().split()
                    first = None
            at = end if first is None else first
            words = text[at:end].lower().split()
        if words:
            yield at, end, words
        at = then


def sentence_runs(text: str, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS
                  ) -> list[tuple[int, int, int]]:
    """The shortest long-enough runs from and up to each sentence, as (start, end, hash of the words).

    Case and white space don't matter to the hash. A text without enough words has no runs."""
    starts, ends, hashes, upto = [], [], [], [0]
    unspaced, least = bool(_UNSPACED.search(text)), min_words * WORD_LETTERS
    for start, end, words in _sentences(text, unspaced):
        starts.append(start)
        ends.append(end)
        hashes.append(_hash(" ".join(words).encode("utf-8", "replace")))
        upto.append(upto[-1] + _size(words, unspaced))
    runs, last = set(), 0
    for first in range(len(starts)):
        last = max(last, first + min_sentences)
        while last < len(upto) and upto[last] - upto[first] < least:
            last += 1
        if last >= len(upto):
            break
        runs.add((first, last))
    first = 0
    for last in range(min_sentences, len(upto)):
        while first + min_sentences < last and upto[last] - upto[first + 1] >= least:
            first += 1
        if upto[last] - upto[first] >= least:
            runs.add((first, last))
    return [(starts[first], ends[last - 1], int.from_bytes(_hash(b"".join(hashes[first:last])), "big", signed=True))
            for first, last in sorted(runs)]


def _without(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the spans, which may overlap, and the number of characters that went."""
    parts, at, gone = [], 0, 0
    for start, end in sorted(spans):
        if end > at:
            parts.append(text[at:max(at, start)])
            gone += end - max(at, start)
            at = end
    return "".join((*parts, text[at:])), gone


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The first place of a passage is
    that with the smallest ``doc_id`` (null before all), then the smallest offset. Returns a row per
    input row: ``doc_id``, ``text`` (empty for null), ``removed_chars`` and ``removed``, the
    removed spans as start and end in characters of the old text, which may overlap. Rows equal in
    ``doc_id`` and text are one document and are treated alike.
    """
    texts = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, k, *run) for i, k, t in zip(batch["doc_id"], batch["text_key"], batch["text"])
                     for run in sentence_runs(t)]
            yield pd.DataFrame(found, columns=["doc_id", "text_key", "start", "end", "run"])

    runs = saved(texts.mapInPandas(find, f"doc_id {id_type}, text_key long, start int, end int, run long"))
    place = F.struct("doc_id", "text_key", "start")
    # Saved, so that Spark can split the join of a run that very many documents have.
    first = saved(runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                  .where("first != last").select("run", "first"))
    later = (runs.join(first, "run").where(~place.eqNullSafe(F.col("first")))
             .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("removed"))
             .withColumnsRenamed({"doc_id": "_id", "text_key": "_key"}))
    marked = texts.join(later, texts["doc_id"].eqNullSafe(later["_id"])
                        & (texts["text_key"] == later["_key"]), "left")
    spans = "array<struct<start:int,end:int>>"
    marked = marked.select("doc_id", "text", F.coalesce("removed", F.array().cast(spans)).alias("removed"))

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [_without(t, [(s["start"], s["end"]) for s in spans]) if len(spans) else (t, 0)
                    for t, spans in zip(batch["text"], batch["removed"])]
            yield batch.assign(text=[t for t, _ in done], removed_chars=[n for _, n in done])[
                ["doc_id", "text", "removed_chars", "removed"]]

    return marked.mapInPandas(clean, f"doc_id {id_type}, text string, removed_chars long, removed {spans}")
