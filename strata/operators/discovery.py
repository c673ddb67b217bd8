"""Distributed discovery of the paths inside JSON documents.

Every row's document is reduced to its shape: the keys of its objects and the
types of their values. A feed of any size has few distinct shapes, which are
counted first, so only these are taken apart into nodes. A node is one key:
which part of the document it belongs to, its path, whether it is a non-empty
object, and its JSON type. Arrays are never entered. A single aggregation keeps
distinct paths; only that small set ever reaches the driver.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.json import with_document

ENVELOPE = 0
PAYLOAD = 1

_NODES = "array<struct<part:int,path:array<string>,depth:int,branch:boolean,kind:string>>"
# A key (quoted unless plain), the start or end of an object or array, or a scalar type.
_SHAPE_TOKEN = re.compile(r"(?:`((?:[^`]|``)*)`|(\w+)): |(OBJECT|ARRAY)<|(>)|(\w+)(?:\(\d+,\d+\))?")
_SCALAR_KINDS = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean"}


def as_object(value: Column) -> Column:
    """A VARIANT object as a struct without fields, which copies none of its values; NULL for anything else."""
    return value.try_cast("struct<>")


def shape_keys(shape: str) -> Iterator[tuple[tuple[str, ...], str, bool]]:
    """(path, JSON type, non-empty object) of every key outside arrays, from a type as schema_of_variant spells it."""
    path: list[str] = []
    arrays = 0
    for token in _SHAPE_TOKEN.finditer(shape, len("OBJECT<")):
        quoted, plain, opened, closed, scalar = token.groups()
        if arrays:
            arrays += bool(opened) - bool(closed)
        elif quoted is not None or plain:
            path.append(plain or quoted.replace("``", "`"))
        elif opened == "OBJECT":
            yield tuple(path), "object", shape[token.end()] != ">"
        else:
            if opened:
                arrays = 1
                yield tuple(path), "array", False
            elif scalar:
                yield tuple(path), _SCALAR_KINDS.get(scalar, "number"), False
            del path[-1:]


def shape_nodes(shape: Column, *, payload_key: str | None = None, max_depth: int | None = None,
                ignore: Sequence[str] = (), with_envelope: bool = True, with_root: bool = False) -> Column:
    """Array of nodes of one document shape.

    With ``payload_key`` the document is an envelope: its other top-level
    keys are envelope nodes (part 0) and the object under ``payload_key`` is
    walked as the payload (part 1). Without it the whole document is the
    payload. The walk stops at ``max_depth``. ``with_root`` adds a payload
    node with an empty path for every document that is an object.
    """
    def nodes(text):
        if text is None or not text.startswith("OBJECT<"):
            return []
        found = [(PAYLOAD, (), 0, True, None)] if with_root else []
        for path, kind, branch in shape_keys(text):
            part = PAYLOAD
            if payload_key is not None:
                if path[0] == payload_key:
                    path = path[1:]
                elif with_envelope and len(path) == 1:
                    part = ENVELOPE
                else:
                    continue
            if path and path[0] not in ignore and (max_depth is None or len(path) <= max_depth):
                found.append((part, path, len(path), branch, kind))
        return found

    return F.udf(nodes, _NODES)(shape)


def with_shapes(df: DataFrame, column: str, qualifies: Callable[[Column], Column]) -> DataFrame:
    """The rows of ``df`` with the ``shape`` of each document that ``qualifies``, a predicate on the parsed document.

    Such a document is NULL in ``column``: what is left of its row is small and
    repeats, so it costs little to store. Other rows are unchanged, with a NULL shape.
    """
    doc = F.col("__doc")
    shaped = with_document(df, column, keep=df.columns).withColumn("shape", F.when(qualifies(doc), F.schema_of_variant(doc)))
    return shaped.drop("__doc").withColumn(column, F.when(F.col("shape").isNull(), F.col(column)))


def _nodes(documents: DataFrame, shape: Column, keep: Sequence[str], **kwargs) -> DataFrame:
    """Nodes of the distinct shapes of documents, and how many documents have each shape."""
    shapes = documents.groupBy(*keep, shape.alias("__shape")).agg(F.count("*").alias("documents"))
    return (shapes.select(*keep, "documents", F.explode(shape_nodes(F.col("__shape"), **kwargs)).alias("n"))
            .select(*keep, "n.part", "n.path", "n.depth", "n.branch", "n.kind", "documents"))


def explode_nodes(df: DataFrame, column: str, *, keep: Sequence[str] = (), **kwargs) -> DataFrame:
    """One row per node of each distinct document shape, beside the ``keep`` columns.

    Node columns: part, path, depth, branch (non-empty object), kind, and
    documents, the number of rows with that shape. Without ``max_depth`` every
    document is walked to its end.
    """
    return _nodes(with_document(df, column, keep=keep), F.schema_of_variant("__doc"), keep, **kwargs)


def discover_paths(df: DataFrame, column: str, *, payload_key: str | None = None,
                   where=None, ignore: Iterable[str] = (),
                   levels: int = 1, max_depth: int | None = None,
                   sample_rows: int | None = None,
                   with_envelope: bool = True, shapes: DataFrame | None = None) -> DataFrame:
    """Distinct paths that flattening at ``levels`` turns into columns.

    Returns ``part`` (0 envelope, 1 payload), ``path`` (array of keys),
    ``depth``, ``is_object`` (a non-empty object in some row) and ``is_scalar``
    (neither an object nor an array in any row looked at). A path that
    is a non-empty object in any row and lies above depth ``levels`` is
    replaced by its descendants; every other path is kept, objects included.
    One level lists the top-level keys only.
    Envelope keys are always kept, whatever they hold.
    ``max_depth`` ends the walk, so objects at that depth are leaves.
    ``where`` (a predicate on the input columns, or a function of the parsed
    document) restricts the rows looked at; ``sample_rows`` looks at only
    that many of them (the cheap mode, which can miss keys). ``shapes``, the
    result of ``with_shapes`` for the same rows and predicate, is read instead
    of ``df``.
    """
    if levels < 1:
        raise ValueError("levels must be at least 1")
    if levels == 1:
        max_depth = 1
    expanded = F.col("is_object") & (F.col("part") == PAYLOAD) & (F.col("depth") < min(levels, max_depth or levels))
    shape = F.schema_of_variant("__doc")
    if shapes is not None:
        src, shape = shapes.where("shape is not null"), F.col("shape")
    elif callable(where):
        src = with_document(df, column).where(where(F.col("__doc")))
    else:
        src = with_document(df if where is None else df.where(where), column)
    if sample_rows is not None:
        src = src.limit(sample_rows)
    nodes = _nodes(src, shape, (), payload_key=payload_key, max_depth=max_depth,
                   ignore=tuple(ignore), with_envelope=with_envelope)
    return (nodes.groupBy("part", "path")
            .agg(F.max("depth").alias("depth"), F.max("branch").alias("is_object"),
                 F.every(~F.col("kind").isin("object", "array")).alias("is_scalar"))
            .where(~expanded)
            .select("part", "path", "depth", "is_object", "is_scalar"))


def collect_paths(paths: DataFrame, max_paths: int | None = None
                  ) -> tuple[list[tuple[str, ...]], list[tuple[str, ...]], set[tuple[int, tuple[str, ...]]]]:
    """Bring discovered paths to the driver, sorted key by key in code-point
    order.

    Returns (envelope paths, payload paths, scalar ones), of which the first two
    become the columns of one projection and the last holds (part, path). With ``max_paths`` more paths than that fail, for feeds in
    which ids serve as object keys.
    """
    chosen = paths.select("part", "path", "is_scalar")
    rows = (chosen if max_paths is None else chosen.limit(max_paths + 1)).collect()
    if max_paths is not None and len(rows) > max_paths:
        raise ValueError(f"more than {max_paths} distinct JSON paths; pass explicit paths")
    envelope = sorted(tuple(r["path"]) for r in rows if r["part"] == ENVELOPE)
    payload = sorted(tuple(r["path"]) for r in rows if r["part"] == PAYLOAD)
    return envelope, payload, {(r["part"], tuple(r["path"])) for r in rows if r["is_scalar"]}
