"""Finding credentials in texts, and telling live ones from copied examples.

A text shows what looks like a credential; only the corpus shows whose it is. A key that stands in
one owner's repositories alone is probably in use, while one that many owners carry is an example
from some manual. Candidates are therefore hashed and counted by distinct repositories and owners
over the whole corpus. Random-looking strings without any telling name are reported only if they
belong to few owners.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import saved, text_or_empty

#: Kinds of spans in the order in which spans with one start are listed. The first three are found
#: by their form alone; ``random`` needs the corpus counts too.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_MIN_VALUE = 6
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")
_MIN_ENTROPY = 3.7
#: A candidate that more owners carry is an example.
MAX_OWNERS = 2


def find_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Every span as (kind, start, end, value), by start and kind; the value of an assignment is
    its right side. ``random`` spans never overlap the others."""
    spans = []
    low = text.lower()
    if any(name in low for name in _ASSIGN_NAMES):
        spans += [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text)
                  if len(m[2]) >= _MIN_VALUE]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    named = sorted((s, e) for _, s, e, _ in spans)
    at = 0
    for m in _RANDOM.finditer(text):
        while at < len(named) and named[at][1] <= m.start():
            at += 1
        if (at == len(named) or named[at][0] >= m.end()) and _looks_random(m[0]):
            spans.append(("random", m.start(), m.end(), m[0]))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _looks_random(value: str) -> bool:
    """Digits, upper and lower case mixed, with no letter much more common than others."""
    if not (re.search(r"[0-9]", value) and re.search(r"[a-z]", value) and re.search(r"[A-Z]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= _MIN_ENTROPY


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [find_spans(t) for t in batch.pop("_text")]
        yield batch.assign(spans=[[{"kind": k, "start": s, "end": e, "value": int.from_bytes(
            hashlib.blake2b(v.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)}
            for k, s, e, v in row] for row in found])


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct ``owners`` and ``repos`` per ``value``, from rows of ``value, owner, repo``; null is
    one more owner or repository. Counted in steps, so that a value which everyone copied is
    reduced by every task before it moves."""
    per_owner = (candidates.select("value", "owner", "repo").distinct()
                 .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repos")))
    return per_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repos").alias("repos"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, owner: str = "source", repo: str = "doc_id",
                 max_owners: int = MAX_OWNERS) -> DataFrame:
    """Find the credentials of every document.

    ``docs`` has ``doc_id, text`` and the columns named by ``owner`` and ``repo``. Returns a row per
    input row, repeated ones too: ``doc_id``; ``n_assign, n_access, n_hex``, the spans of each kind
    that is found by form; ``base_sha256`` of their list; ``spans``, all spans as
    ``kind:start:end`` by start, joined by commas; ``n_live`` and ``n_example``, how many of these hold a value
    of at most ``max_owners`` owners, or of more. Offsets count characters. A null or empty text has none.
    """
    rows = docs.select("doc_id", F.col(owner).cast("string").alias("owner"),
                       F.col(repo).cast("string").alias("repo"), text_or_empty(F.col("text")).alias("_text"))
    kinds = "array<struct<kind:string,start:long,end:long,value:long>>"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInPandas(_scan, f"doc_id {id_type}, owner string, repo string, spans {kinds}")
    found = saved(found.withColumn("_row", F.monotonically_increasing_id()))
    spans = found.select("_row", "owner", "repo", F.explode("spans").alias("span"))
    owners = ownership(spans.select(F.col("span.value").alias("value"), "owner", "repo"))
    judged = (spans.select("_row", "span", F.col("span.value").alias("value")).join(owners, "value")
              .groupBy("_row").agg(F.collect_set(F.when(F.col("owners") > max_owners, F.col("value")))
                                   .alias("_examples")))
    out = found.join(judged, "_row", "left").withColumn(
        "_examples", F.coalesce("_examples", F.array().cast("array<long>")))
    base = F.filter("spans", lambda s: s["kind"] != "random")
    example = lambda s: F.array_contains(F.col("_examples"), s["value"])
    shown = F.filter("spans", lambda s: (s["kind"] != "random") | ~example(s))
    count = lambda spans, test: F.size(F.filter(spans, test)).cast("long")
    of_kind = lambda kind: count("spans", lambda s: s["kind"] == kind)
    return out.select(
        "doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(shown).alias("spans"),
        count(shown, lambda s: ~example(s)).alias("n_live"), count(shown, example).alias("n_example"))
