"""Finds secrets in texts, and links the parts of credentials that give little away one by one.

Some parts are reported wherever they stand: values assigned to a password or token, access key ids and long
hexadecimal keys. Others are weak: a login name, a web address or a random-looking string is mostly harmless. Such
candidates are joined as intervals with the other parts of the same text, and reported only if what completes them
stands in their scope: a login or an access key id near a random-looking string or a secret, and an address near both.
A scope reaches some hundred characters to both sides, but never over an empty line.

All parts of a text lie in its row, so the join is one over sorted positions and moves nothing over the network.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from sitelens.llm.common import documents

#: Kinds of parts, in the order in which parts with the same start are listed. The first three need no company.
KINDS = ("assign", "access", "hex", "key", "login", "endpoint")
CERTAIN = KINDS[:3]
_ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_SHORTEST_VALUE = 8
_ACCESS_KEY_ID = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_KEY = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_LOGIN = re.compile(
    r"""(?<![A-Za-z0-9._%+-])(?:(?i:user(?:_?name)?|login|account|client_?id)["']?\x20?[:=]\x20?["']?[A-Za-z0-9._@+-]{3,}"""
    r"""|[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"""
)
_ENDPOINT = re.compile(r"""(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*+://[^\s"'<>]+""")
_EMPTY_LINE = re.compile(r"\n[ \t\r]*\n")
_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))


def _spans(pattern: re.Pattern, text: str) -> np.ndarray:
    return np.array([m.span() for m in pattern.finditer(text)], np.int64).reshape(-1, 2)


def _looks_random(text: str) -> bool:
    """Whether small letters, capitals and digits alternate as they do in keys, rather than in names and paths."""
    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "" for c in text]
    return {"a", "A", "0"} <= set(kinds) and 3 * sum(a != b for a, b in zip(kinds, kinds[1:])) >= len(text)


def _near(scopes: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Which of the intervals ``scopes`` overlap one of ``parts``."""
    begun = np.searchsorted(np.sort(parts[:, 0]), scopes[:, 1])
    return begun > np.searchsorted(np.sort(parts[:, 1]), scopes[:, 0], "right")


def credential_spans(text: str, reach: int = 300) -> list[tuple[int, int, int]]:
    """(start, number of its kind, end) of all parts reported in ``text``, in order."""
    assigned = [m.span() for m in _ASSIGNED.finditer(text) if len(m[1]) >= _SHORTEST_VALUE]
    found = {"assign": np.array(assigned, np.int64).reshape(-1, 2), "access": _spans(_ACCESS_KEY_ID, text), "hex": _spans(_HEX_KEY, text)}
    certain = np.concatenate(list(found.values()))
    random = np.array([s for s in _spans(_RANDOM, text).tolist() if _looks_random(text[slice(*s)])], np.int64).reshape(-1, 2)
    random = random[~_near(random, certain)]
    if len(certain) or len(random):
        breaks = _spans(_EMPTY_LINE, text)
        opens, closes = np.append(0, breaks[:, 1]), np.append(breaks[:, 0], len(text))

        def in_scope(of: np.ndarray, parts: np.ndarray) -> np.ndarray:
            low = np.maximum(of[:, 0] - reach, opens[np.searchsorted(opens, of[:, 0], "right") - 1])
            high = np.minimum(of[:, 1] + reach, closes[np.minimum(np.searchsorted(closes, of[:, 1]), len(closes) - 1)])
            return _near(np.stack([low, high], axis=1), parts)

        logins, endpoints = _spans(_LOGIN, text), _spans(_ENDPOINT, text)
        logins = logins[~_near(logins, certain)]
        identifiers = np.concatenate([found["access"], logins])
        secrets = np.concatenate([found["assign"], found["hex"], random])
        found["key"] = random[in_scope(random, identifiers)]
        found["login"] = logins[in_scope(logins, secrets)]
        found["endpoint"] = endpoints[in_scope(endpoints, identifiers) & in_scope(endpoints, secrets)]
    return sorted((start, KINDS.index(kind), end) for kind, spans in found.items() for start, end in spans.tolist())


def _find(reach: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [credential_spans(text.as_py() or "", reach) for text in batch.columns[-1]]
            start, kind, end = np.array([s for spans in found for s in spans], np.int64).reshape(-1, 3).T
            spans = pa.StructArray.from_arrays([pa.array(KINDS).take(pa.array(kind)), pa.array(start), pa.array(end)], ["kind", "start", "end"])
            bounds = pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(bounds, spans)], names=[*batch.schema.names[:-1], "spans"])

    return find


def find_credentials(docs: DataFrame, reach: int = 300) -> DataFrame:
    """The secrets in each text as spans (kind, start, end by characters; end exclusive), by start, then kind.

    ``docs`` has a column text, which gives way to spans; other columns stay, but for one of that name. ``reach`` is
    how many characters a scope extends to both sides of a weak candidate. A null or empty text has no spans. Rows are
    independent, so repeated rows and null ids make no difference.
    """
    others = [c for c in docs.columns if c not in ("text", "spans")]
    rows = docs.select(*[f"`{c}`" for c in others], "text")
    return rows.mapInArrow(_find(reach), StructType([*rows.schema.fields[:-1], StructField("spans", _SPANS)]))


def _of_kinds(*kinds: str) -> F.Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of certain secrets by kind, a digest of where they are, and all reported spans."""
    found = find_credentials(documents(spark, tables_dir).select("doc_id", "text"))
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in CERTAIN]
    digest = F.sha2(_listed(_of_kinds(*CERTAIN)).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _listed(F.col("spans")).alias("spans"))
