"""Secrets in texts, told from copied examples by who else has them.

Patterns find assignments, access keys and long hex strings. Further long
mixed tokens are only candidates: whether one is reported depends on the
whole corpus. The hash of each candidate is counted by distinct owner,
repository and document. A value that many of them have is a copied example;
one that only few documents of its owner have looks live.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.scratch import stored

KINDS = ("assign", "access", "hex", "token")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_KEYWORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
_MIXED = re.compile(r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9].*[0-9].*[0-9])", re.S)

Find = tuple[int, int, int, str]  # start, kind's place in KINDS, end, value


def pattern_finds(text: str) -> list[Find]:
    """Pattern matches by start, then kind."""
    finds, lower = [], text.encode().lower()
    if any(word in lower for word in _KEYWORDS):
        finds += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        finds += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    finds += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(finds)


def token_finds(text: str, finds: list[Find]) -> list[Find]:
    """Long tokens of mixed letters and digits that no pattern match overlaps."""
    return [
        (m.start(), 3, m.end(), m[0])
        for m in _TOKEN.finditer(text)
        if _MIXED.match(m[0]) and not any(f[0] < m.end() and m.start() < f[2] for f in finds)
    ]


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    owner: str | Column = "owner",
    repository: str | Column = "repository",
    keep: tuple[str, ...] = (),
    max_owners: int = 1,
    max_repositories: int = 3,
    max_documents: int = 3,
) -> DataFrame:
    """The columns ``keep`` of each row of ``docs`` and a struct ``secrets``.

    ``base`` holds the pattern matches, ``spans`` these and the candidate
    tokens that look live: their value occurs with at most ``max_owners``
    owners and ``max_repositories`` repositories (a NULL is none), in at most
    ``max_documents`` rows of ``docs``.
    ``n_live`` counts the spans whose value looks live. Spans are
    (start, kind's place, kind, end) in code points, by start, then kind. A
    NULL or empty text has none.
    """
    span = "struct<start:int,place:int,kind:string,end:int,value:binary>"
    item = pa.struct(
        [("start", pa.int32()), ("place", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("value", pa.binary())]
    )

    @F.arrow_udf(f"array<{span}>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            finds = pattern_finds(t or "")
            out.append([
                {"start": s, "place": k, "kind": KINDS[k], "end": e,
                 "value": hashlib.blake2b(v.encode(), digest_size=16).digest()}
                for s, k, e, v in finds + token_finds(t or "", finds)
            ])
        return pa.array(out, pa.list_(item))

    column = lambda c: F.col(c) if isinstance(c, str) else c
    scanned = stored(
        docs.select(
            F.struct(*keep).alias("kept") if keep else F.lit(0).alias("kept"),
            column(owner).alias("owner"), column(repository).alias("repository"),
            scan(text).alias("finds"), F.monotonically_increasing_id().alias("row"),
        ),
        "secret-scan",
    )
    finds = scanned.select("row", "owner", "repository", F.explode("finds").alias("find"))
    value = F.col("find")["value"].alias("value")
    values = F.explode(F.array_distinct(F.transform("finds", lambda s: s["value"]))).alias("value")
    holders = scanned.select(values, "owner", "repository").groupBy("value", "owner", "repository").count()
    live = (
        holders.groupBy("value")
        .agg(
            F.count_distinct("owner").alias("owners"),
            F.count_distinct("repository").alias("repositories"),
            F.sum("count").alias("documents"),
        )
        .where((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
        .where(F.col("documents") <= max_documents)
    )
    spans_of = lambda finds: F.array_sort(F.transform(finds, lambda s: s.dropFields("value")))
    live_finds = (
        finds.select("row", "find", value)
        .join(live.select("value"), "value")
        .groupBy("row")
        .agg(F.collect_list("find").alias("live"))
    )
    base = F.filter("finds", lambda s: s["place"] < 3)
    added = F.filter(F.coalesce("live", F.array().cast(f"array<{span}>")), lambda s: s["place"] == 3)
    found = scanned.join(live_finds, "row", "left").select(
        "kept",
        F.struct(
            spans_of(base).alias("base"),
            spans_of(F.concat(base, added)).alias("spans"),
            F.coalesce(F.size("live"), F.lit(0)).cast("long").alias("n_live"),
        ).alias("secrets"),
    )
    return found.select(*(["kept.*"] if keep else []), "secrets")
