"""Flattening JSON documents into one string column per path."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.json import json_field, json_scalar, with_document
from strata.operators.discovery import ENVELOPE, PAYLOAD, collect_paths, discover_paths
from strata.operators.snapshots import filter_latest_load

_SEPARATORS = re.compile(r"[ \-]")


def column_name(path: Sequence[str]) -> str:
    """Output name of a path: lower case, segments joined by ``__`` (which also
    stands for a dot inside a key), spaces and dashes turned into ``_``. Camel
    case is not split."""
    return _SEPARATORS.sub("_", ".".join(path).lower()).replace(".", "__")


def _split(path: str | Sequence[str]) -> tuple[str, ...]:
    return tuple(path.split(".")) if isinstance(path, str) else tuple(path)


def _check_names(names: list[str], sources: list[str]) -> None:
    seen: dict[str, str] = {}
    for name, src in zip(names, sources):
        if name in seen:
            raise ValueError(f"paths {seen[name]!r} and {src!r} both map to column {name!r}")
        seen[name] = src


def project_paths(df: DataFrame, column: str, payload_paths: Sequence[Sequence[str]], *,
                  payload_key: str | None = None,
                  envelope_paths: Sequence[Sequence[str]] = (),
                  keep: Iterable[str | Column] = (),
                  doc_where: Callable[[Column], Column] | None = None,
                  scalars: Collection[tuple[int, tuple[str, ...]]] = ()) -> DataFrame:
    """One select: kept columns, then envelope scalars, then payload scalars.

    The document is parsed once, behind a one-element generator, and every
    column reads that VARIANT. ``doc_where`` filters rows by a predicate on
    the parsed document, so the filter reads the same VARIANT. ``scalars``
    names paths, as (part, path), that hold no object or array in any row;
    these are read without a look at the type of each value.
    """
    keep = [F.expr(c) if isinstance(c, str) else c for c in keep]
    keep_names = [df.select(c).columns[0] for c in keep]
    env = [tuple(p) for p in envelope_paths]
    pay = [tuple(p) for p in payload_paths]
    names = keep_names + [column_name(p) for p in env] + [column_name(p) for p in pay]
    _check_names(names, keep_names + [".".join(p) for p in env] +
                 [".".join(p) for p in pay])
    tmp = "__strata_doc"
    parsed = with_document(df.select(*[c.alias(n) for c, n in zip(keep, keep_names)], column),
                           column, keep=keep_names, alias=tmp, exact_numbers=True)
    doc = F.col(tmp)
    if doc_where is not None:
        parsed = parsed.where(doc_where(doc))
    prefix = [] if payload_key is None else [payload_key]

    def text(part: int, path: tuple[str, ...]) -> Column:
        segments = [*prefix, *path] if part == PAYLOAD else list(path)
        value = json_field(doc, segments, "string") if (part, path) in scalars else json_scalar(doc, segments)
        return value.alias(column_name(path))

    return parsed.select(*[F.col(n) for n in keep_names], *[text(ENVELOPE, p) for p in env], *[text(PAYLOAD, p) for p in pay])


def flatten_json(df: DataFrame, column: str, *, payload_key: str | None = None,
                 keep: Iterable[str | Column] = (),
                 where: Column | str | Callable[[Column], Column] | None = None,
                 ignore: Iterable[str] = (), levels: int = 1, max_depth: int | None = None,
                 latest_by: str | None = None,
                 paths: Sequence[str | Sequence[str]] | None = None,
                 sample_rows: int | None = None, max_paths: int | None = None,
                 shapes: DataFrame | None = None) -> DataFrame:
    """Flatten the JSON documents in ``column`` into string columns.

    - ``payload_key``: the documents are envelopes; their other top-level
      keys become columns and the object under this key is flattened.
    - ``keep``: input columns (or SQL expressions) emitted first, unchanged.
    - ``where``: predicate on input rows, applied to discovery and output;
      either on the input columns or, as a function of the parsed document,
      on the document itself (which then is parsed only once).
    - ``ignore``: envelope keys and top-level payload keys left out, with
      their subtrees.
    - ``levels``: objects above this depth are replaced by their descendants.
    - ``max_depth``: depth at which the walk stops; objects there are leaves.
    - ``latest_by``: keep only rows of the newest UTC load day of this
      column, taken over the unfiltered input.
    - ``paths``: explicit dotted payload paths; skips discovery, envelope
      columns and ``ignore``.
    - ``sample_rows``: discover from that many qualifying rows only.
    - ``max_paths``: fail if discovery finds more paths than this.
    - ``shapes``: ``with_shapes`` of the same input and ``where``, if stored
      already; discovery and the search for the newest day read it instead.

    Discovery runs over all qualifying rows before the day filter, so a day
    with no qualifying rows still yields every column.
    """
    selected = df if latest_by is None else filter_latest_load(df, latest_by, shapes)
    doc_where = where if callable(where) else None
    if where is not None and doc_where is None:
        selected = selected.where(where)
    if paths is not None:
        return project_paths(selected, column, [_split(p) for p in paths],
                             payload_key=payload_key, keep=keep, doc_where=doc_where)
    found = discover_paths(df, column, payload_key=payload_key, where=where,
                           ignore=ignore, levels=levels, max_depth=max_depth,
                           sample_rows=sample_rows, shapes=shapes)
    envelope, payload, scalars = collect_paths(found, max_paths)
    return project_paths(selected, column, payload, payload_key=payload_key,
                         envelope_paths=envelope, keep=keep, doc_where=doc_where,
                         scalars=scalars if sample_rows is None else ())
