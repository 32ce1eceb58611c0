"""Read fields out of crawled HTML pages as a distributed Spark job.

Each page is parsed once, inside the task that scanned it (``mapInArrow``), by
the small selector helper in :mod:`orchard.functions.html_select`; only the
extracted fields -- a few short strings per page -- leave the task.  They are
written once and serve every later step: choosing the latest good fetch of each
URL reads and shuffles small rows, never HTML.

All cleaning of the extracted text (splitting, number parsing, URL joins) is
left to Spark column expressions in the callers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, IntegerType, LongType, MapType,
                               StringType, StructField, StructType, TimestampNTZType)

from orchard.functions.html_select import Field, Records, Select, find_all, find_path, parse, text_of
from orchard.session import materialize

# Scheme and host of an absolute URL ("https://host"), used to resolve site-relative links.
SITE_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)"

# The characters Python's str.strip() removes: ASCII white space, the file/group/record/unit
# separators, NEL, no-break space and the Unicode space separators.
PY_WHITESPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def strip_text(col):
    """Remove leading and trailing white space, the Unicode set included (unlike ``trim``)."""
    return F.regexp_replace(col, f"^{PY_WHITESPACE}+|{PY_WHITESPACE}+$", "")


def site_of(url_col):
    """Scheme and host of an absolute URL."""
    return F.regexp_extract(url_col, SITE_PATTERN, 1)


def good_fetches(pages: DataFrame) -> DataFrame:
    """Fetches that returned a page: status below 400 and a body."""
    return pages.where((F.col("status") < 400) & F.col("html").isNotNull())


def latest_good_fetch(pages: DataFrame) -> DataFrame:
    """(url, page_id) of each URL's usable page: its latest good fetch by fetched_at, then page_id.

    Only the narrow columns are aggregated (partially, map side), so this never moves HTML.
    """
    return (good_fetches(pages.select("page_id", "url", "fetched_at", "status", "html"))
            .groupBy("url")
            .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")))


# ---------------------------------------------------------------- field extraction

def _spec_type(spec) -> DataType:
    if isinstance(spec, Records):
        return ArrayType(StructType([StructField(n, _spec_type(f)) for n, f in spec.fields]))
    if isinstance(spec, Field):
        return BooleanType() if spec.exists else StringType()
    raise TypeError(f"not a field spec: {spec!r}")


def _arrow_type(t: DataType) -> pa.DataType:
    if isinstance(t, StringType):
        return pa.string()
    if isinstance(t, BooleanType):
        return pa.bool_()
    if isinstance(t, LongType):
        return pa.int64()
    if isinstance(t, IntegerType):
        return pa.int32()
    if isinstance(t, ArrayType):
        return pa.list_(_arrow_type(t.elementType))
    if isinstance(t, MapType):
        return pa.map_(_arrow_type(t.keyType), _arrow_type(t.valueType))
    if isinstance(t, StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in t.fields])
    raise TypeError(f"unsupported type {t.simpleString()}")


def _arrow_schema(schema: StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])


FETCH_FIELDS = [StructField("page_id", LongType()), StructField("url", StringType()),
                StructField("fetched_at", TimestampNTZType()), StructField("status", IntegerType()),
                StructField("good", BooleanType())]


def read_fetches(pages: DataFrame, kinds: dict[str, tuple[str, dict]]) -> DataFrame:
    """One row per fetch: ``page_id``, ``url``, ``fetched_at``, ``status``, ``good`` and a
    struct column per kind of page.

    ``kinds`` gives each kind's URL pattern and named field specs.  A :class:`Field` gives
    a string (text or attribute; NULL when its element is absent) or a boolean
    (``exists``); a :class:`Records` gives an array of structs.  The struct is NULL for
    pages of other kinds and failed fetches.  Every page is read and parsed once, and
    the result is kept in the checkpoint folder.
    """
    specs = {kind: fields for kind, (_, fields) in kinds.items()}
    types = {kind: StructType([StructField(n, _spec_type(f)) for n, f in fields.items()])
             for kind, fields in specs.items()}
    arrow_types = {kind: _arrow_type(t) for kind, t in types.items()}
    names = [f.name for f in FETCH_FIELDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {kind: [] for kind in specs}
            for html, own in zip(batch.column("html").to_pylist(), batch.column("kinds").to_pylist()):
                root = parse(html) if html is not None else None
                for kind, fields in specs.items():
                    found[kind].append({n: f.read(root) for n, f in fields.items()}
                                       if root is not None and kind in own else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), *(pa.array(found[k], arrow_types[k]) for k in specs)],
                [*names, *specs])

    good = F.coalesce((F.col("status") < 400) & F.col("html").isNotNull(), F.lit(False))
    own = F.array_compact(F.array(*[F.when(F.col("url").rlike(pattern), F.lit(kind))
                                    for kind, (pattern, _) in kinds.items()]))
    wanted = (pages.select("page_id", "url", "fetched_at", "status", good.alias("good"), "html",
                           own.alias("kinds"))
              .withColumn("html", F.when(F.col("good") & (F.size("kinds") > 0), F.col("html"))))
    schema = StructType([*FETCH_FIELDS, *(StructField(k, t) for k, t in types.items())])
    return materialize(wanted.mapInArrow(run, schema))


def usable_fields(fetches: DataFrame, kind: str) -> DataFrame:
    """``url`` and the fields of each URL's usable page among the pages of a kind."""
    own = fetches.where(F.col(kind).isNotNull())
    winners = own.groupBy("url").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return own.join(winners.select("page_id"), "page_id", "left_semi").select("url", f"{kind}.*")


# ---------------------------------------------------------------- generic elements

ELEMENT_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("url", StringType()),
    StructField("position", IntegerType()),
    StructField("tag", StringType()),
    StructField("text", StringType()),
    StructField("attributes", MapType(StringType(), StringType())),
])


def page_elements(pages: DataFrame, item: Select, within: tuple[Select, ...] = (),
                  first: bool = False, text_mode: str = "strip") -> DataFrame:
    """Every element matching ``item`` inside the first match of the ``within`` path.

    One row per element: the page, the element's 1-based position among the page's
    matches (document order), its tag, its text (``pieces``, ``strip`` or ``raw``)
    and all its attributes.  ``first`` keeps only the first match of each page.
    """
    arrow_schema = _arrow_schema(ELEMENT_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("page_id").to_pylist()
            urls = batch.column("url").to_pylist()
            htmls = batch.column("html").to_pylist()
            rows = []
            for page_id, url, html in zip(ids, urls, htmls):
                if html is None:
                    continue
                root = parse(html)
                scope = find_path(root, within) if within else root
                if scope is None:
                    continue
                found = find_all(scope, item)
                if first:
                    found = found[:1]
                for pos, el in enumerate(found, start=1):
                    rows.append({"page_id": page_id, "url": url, "position": pos, "tag": el.tag,
                                 "text": text_of(el, text_mode),
                                 "attributes": list(el.attrs.items())})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return pages.select("page_id", "url", "html").mapInArrow(run, ELEMENT_SCHEMA)


def usable_page_elements(pages: DataFrame, item: Select, within: tuple[Select, ...] = (),
                         first: bool = False, text_mode: str = "strip") -> DataFrame:
    """:func:`page_elements` over each URL's usable page only."""
    candidates = good_fetches(pages)
    winners = latest_good_fetch(candidates)
    return (page_elements(candidates, item, within, first, text_mode)
            .join(winners.select("page_id"), "page_id", "left_semi"))
