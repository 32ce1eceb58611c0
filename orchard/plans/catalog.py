"""Book award catalog: from crawled index, category and book pages to a ranked table.

The crawl holds three kinds of page, told apart by URL:

* award index pages ``.../awards/{edition}`` list the categories;
* category pages ``.../awards/{edition}/{slug}`` list nominated books and, in a
  parallel list, their vote counts (paired by position);
* book pages ``.../book/show/{id}.{words}`` carry title, author, ratings,
  edition and author statistics.

Each URL may have been fetched several times; its usable page is its latest
fetch (by ``fetched_at``, then ``page_id``) with status below 400 and a body.
:func:`read_crawl` parses every page once, where it is scanned; everything after
that works on its narrow result (``fetches``) with column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.html_select import Field, Records, Select
from orchard.functions.statistics import pearson
from orchard.operators.quantiles import PARTS_PER_GROUP, join_group, ranked_histogram
from orchard.session import materialize
from orchard.sources.files import export_table, read_csv
from orchard.operators.pages import (good_fetches, read_fetches, site_of, strip_text, usable_fields,
                                     usable_page_elements)

INDEX_URL = r"/awards/[^/]+$"
CATEGORY_URL = r"/awards/[^/]+/[^/]+$"
BOOK_URL = r"/book/show/"
NBSP = "\u00a0"

# Selectors of the award site's markup.
MAIN_CONTENT = Select("div", cls="mainContentFloat")
CATEGORY_LIST = Select("ul", cls="categoriesList")
NOMINEE_CELL = Select("div", cls="js-tooltipTrigger tooltipTrigger")
VOTE_TEXT = Select("strong", cls="uitext result")
LINK = Select("a")

INDEX_SPEC = {
    "items": Records(
        item=Select("li"),
        within=(MAIN_CONTENT, CATEGORY_LIST),
        fields=(("has_link", Field(path=(LINK,), exists=True)),
                ("text", Field(path=(LINK,), text="raw")),
                ("href", Field(path=(LINK,), attr="href")))),
}

CATEGORY_SPEC = {
    "cells": Records(
        item=NOMINEE_CELL, within=(MAIN_CONTENT,),
        fields=(("book_id", Field(attr="data-resource-id")),
                ("has_link", Field(path=(LINK,), exists=True)),
                ("href", Field(path=(LINK,), attr="href")))),
    "vote_texts": Records(item=VOTE_TEXT, within=(MAIN_CONTENT,),
                          fields=(("text", Field(text="raw")),)),
}

RATING_BLOCK = (Select("div", cls="BookPageMetadataSection__ratingStats"),
                Select("a", cls="RatingStatistics RatingStatistics__interactive"))

BOOK_SPEC = {
    "title": Field(path=(Select("h1", cls="Text Text__title1"),), text="pieces"),
    "author": Field(path=(Select("div", cls="BookPageMetadataSection__contributor"),), text="pieces"),
    "avg_rating": Field(path=RATING_BLOCK + (Select("div", cls="RatingStatistics__rating"),),
                        text="pieces"),
    "meta": Field(path=RATING_BLOCK + (Select("div", cls="RatingStatistics__meta"),), text="pieces"),
    "pages_text": Field(path=(Select("p", attrs=(("data-testid", "pagesFormat"),)),), text="pieces"),
    "publication_text": Field(path=(Select("p", attrs=(("data-testid", "publicationInfo"),)),),
                              text="pieces"),
    "labels": Records(item=Select("span", cls="Button__labelItem"),
                      fields=(("text", Field(text="strip")),)),
    "info": Field(path=(Select("div", cls="FeaturedPerson__infoPrimary"),
                        Select("span", cls="Text Text__body3 Text__subdued")), text="raw"),
}

PAGE_KINDS = {
    "index": (INDEX_URL, INDEX_SPEC),
    "category": (CATEGORY_URL, CATEGORY_SPEC),
    "book": (BOOK_URL, BOOK_SPEC),
}

BOOK_FIELD_COLUMNS = ["title", "author", "avg_rating", "ratings", "reviews", "pages",
                      "publication_date", "kindle_price", "books", "followers"]


def _digits_number(col):
    """The digits of a text read as a number; NULL when it holds none."""
    digits = F.regexp_replace(col, "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def _scaled_count(col, word: str):
    """The number written before ``word``: commas allowed, optional k or m suffix."""
    pattern = rf"([0-9][0-9,]*(?:\.[0-9]+)?)[\s\xa0]*([kKmM]?)[\s\xa0]*{word}"
    num = F.regexp_extract(col, pattern, 1)
    suffix = F.lower(F.regexp_extract(col, pattern, 2))
    scale = F.when(suffix == "k", 1000).when(suffix == "m", 1000000).otherwise(1)
    value = F.regexp_replace(num, ",", "").try_cast("double") * scale
    return F.when(num != "", F.round(value).cast("bigint"))


def read_crawl(pages: DataFrame, *kinds: str) -> DataFrame:
    """Every fetch with the fields of its page, for the given kinds of page (default: all)."""
    return read_fetches(pages, {kind: PAGE_KINDS[kind] for kind in kinds or PAGE_KINDS})


# ---------------------------------------------------------------- index and category pages

def category_links(fetches: DataFrame) -> DataFrame:
    """Each category link of each award index page, in page order.

    List items without a link are skipped; ``link_position`` counts the kept ones.
    """
    idx = usable_fields(fetches, "index")
    kept = F.filter("items", lambda x: x["has_link"])
    links = idx.select("url", F.posexplode(kept).alias("pos", "item"))
    text = strip_text(F.col("item.text"))
    return links.select(
        F.col("url").alias("index_url"),
        (F.col("pos") + 1).cast("int").alias("link_position"),
        text.alias("category_text"),
        F.col("item.href").alias("hyperlink"),
        F.concat(site_of(F.col("url")), F.col("item.href")).alias("category_url"),
        F.substring_index(text, "\n", 1).alias("category"),
    )


def category_nominees(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Nominated books of each linked category page with their votes, paired by position.

    The n-th nominee cell pairs with the n-th vote text, up to the shorter list;
    cells without a link are dropped.
    """
    cat = usable_fields(fetches, "category")
    joined = links.select("category_url", "category").join(
        cat.withColumnRenamed("url", "category_url"), "category_url")
    paired = joined.select(
        "category_url", "category",
        F.posexplode(F.arrays_zip("cells", "vote_texts")).alias("pos", "pair"),
        F.least(F.size("cells"), F.size("vote_texts")).alias("n_pairs"))
    kept = paired.where((F.col("pos") < F.col("n_pairs")) & F.col("pair.cells.has_link"))
    return kept.select(
        "category_url", "category",
        F.col("pair.cells.book_id").alias("book_id"),
        F.concat(site_of(F.col("category_url")), F.col("pair.cells.href")).alias("book_link"),
        _digits_number(F.col("pair.vote_texts.text")).alias("votes"),
    )


def page_rejects(nominees: DataFrame, fetches: DataFrame) -> DataFrame:
    """Nominated book links with no good fetch: never fetched, or every fetch failed.

    Fetch history is reduced per URL before the join.
    """
    history = (fetches.groupBy("url")
               .agg(F.max("good").alias("any_ok"),
                    F.max_by("status", F.struct("fetched_at", "page_id")).alias("last_status")))
    wanted = nominees.groupBy("book_link").agg(F.count(F.lit(1)).alias("nominations"))
    out = wanted.join(history, wanted["book_link"] == history["url"], "left")
    return (out.where(F.col("any_ok").isNull() | ~F.col("any_ok"))
            .select("book_link",
                    F.when(F.col("url").isNull(), F.lit("not fetched"))
                    .otherwise(F.lit("failed")).alias("reason"),
                    F.col("last_status").cast("int").alias("last_status"),
                    "nominations"))


# ---------------------------------------------------------------- book pages

def book_fields(fetches: DataFrame) -> DataFrame:
    """Every field read from each usable book page, one row per ``book_url``."""
    raw = usable_fields(fetches, "book")
    meta = F.col("meta")
    at = F.instr(meta, "ratings")
    has_ratings = meta.isNotNull() & (at > 0)
    rest = F.expr("substr(meta, instr(meta, 'ratings') + 7)")
    pages_text = F.col("pages_text")
    pub = F.col("publication_text")
    info = F.col("info")
    kindle = F.get(F.filter("labels", lambda x: x["text"].contains("Kindle")), 0)["text"]
    return raw.select(
        F.col("url").alias("book_url"),
        "title", "author", "avg_rating",
        F.when(has_ratings, F.substring_index(meta, "ratings", 1)).alias("ratings"),
        F.when(has_ratings, strip_text(F.replace(rest, F.lit("reviews"), F.lit("")))).alias("reviews"),
        F.when(pages_text != "", strip_text(F.substring_index(pages_text, ",", 1))).alias("pages"),
        F.when(pub != "", strip_text(F.substring_index(pub, "First published", -1)))
        .alias("publication_date"),
        kindle.alias("kindle_price"),
        F.substring_index(info, NBSP, 1).alias("books"),
        F.regexp_replace(F.try_element_at(F.split(info, NBSP), F.lit(2)), "[^0-9]", "")
        .alias("followers"),
        _scaled_count(info, "books").alias("books_count"),
        _scaled_count(info, "followers").alias("followers_count"),
    )


def book_details(nominees: DataFrame, books: DataFrame) -> DataFrame:
    """One record per nominee whose book page is usable, with that page's fields.

    A book nominated in two categories gives two rows; nominees without a usable
    page are left out (they are listed by :func:`page_rejects`).
    """
    return nominees.join(books, nominees["book_link"] == books["book_url"]).select(
        "category_url", "category", "book_id", "book_url", *BOOK_FIELD_COLUMNS, "votes")


# ---------------------------------------------------------------- typed and ranked catalog

def books_clean(details: DataFrame) -> DataFrame:
    """Typed publication date and rating, Kindle price and numeric page count."""
    kp = F.col("kindle_price")
    after_dollar = F.expr("substr(kindle_price, instr(kindle_price, '$') + 1)")
    price_text = F.regexp_replace(
        F.regexp_extract(after_dollar, r"^\s*([0-9][0-9,]*(?:\.[0-9]+)?)", 1), ",", "")
    has_price = kp.contains("Kindle") & kp.contains("$")
    first_digits = F.regexp_extract(F.col("pages"), "([0-9]+)", 1)
    return details.withColumns({
        "publication_date": F.try_to_date(F.col("publication_date"), "MMMM d, yyyy"),
        "avg_rating": F.col("avg_rating").try_cast("double"),
        "price": F.when(has_price & (price_text != ""), price_text.try_cast("double")),
        "numeric_pages": F.when(first_digits != "", first_digits.try_cast("double")),
    })


# scope key of the rank over all rows; category scopes are JSON objects, so never equal it
_ALL_ROWS = "*"


def _scope_ranks(df: DataFrame, order_col: str, partition: list[str]) -> DataFrame:
    """(_scope, order_col, rank) for every scope: each ``partition`` value and all rows.

    The rank is by ``order_col`` descending, ties sharing the mean of their
    positions (truncated).  Rows are counted per (scope, value) with a partially
    aggregated grouping; the distinct values of each scope are cut into sketch
    ranges and ranked per range with offsets from the ranges below (the
    exact-quantile ranking).  No step sorts the rows, and no task holds every
    distinct value of a scope, so a category holding most rows is still spread.
    A NULL partition value is a scope of its own, as in a window's PARTITION BY.
    """
    scope = F.to_json(F.struct(*partition))
    hist = (df.where(F.col(order_col).isNotNull())
            .select(F.explode(F.array(scope, F.lit(_ALL_ROWS))).alias("_scope"),
                    F.col(order_col).alias("v"))
            .groupBy("_scope", "v").agg(F.count(F.lit(1)).alias("c")))
    ranked, sizes = ranked_histogram(hist, ["_scope"])
    # rows with a larger value are those ranked above this value's span
    ahead = F.col("n") - F.col("hi")
    return join_group(ranked, sizes, ["_scope"]).select(
        "_scope", F.col("v").alias(order_col),
        (ahead + F.floor((F.col("c") + 1) / 2)).cast("bigint").alias("rank"))


def with_ranks(details: DataFrame) -> DataFrame:
    """Add the rank within the category text (``genre_rank``) and over all rows (``overall_rank``).

    Both ranks come from one per-(scope, vote value) histogram ranked in sketch
    ranges (see ``_scope_ranks``) and are joined back on the vote value; NULL votes get
    NULL ranks.  Rows are dealt over parts, each with a copy of the ranks, so a vote count
    that very many books share does not gather in one task.
    """
    ranks = _scope_ranks(details, "votes", ["category"]).withColumnRenamed("votes", "_votes").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS_PER_GROUP - 1))))
    genre = ranks.where(F.col("_scope") != _ALL_ROWS).withColumnRenamed("rank", "genre_rank")
    overall = (ranks.where(F.col("_scope") == _ALL_ROWS).drop("_scope")
               .withColumnRenamed("rank", "overall_rank"))
    dealt = F.xxhash64("book_id", "category_url")
    # vote counts are never negative: rows without one are dealt over many keys that match nothing
    votes = F.coalesce("votes", -1 - F.pmod(dealt, F.lit(4096)))
    keyed = details.withColumns({"_scope": F.to_json(F.struct("category")), "_votes": votes,
                                 "_part": F.pmod(dealt, F.lit(PARTS_PER_GROUP)).cast("int")})
    return (keyed.join(genre, ["_scope", "_votes", "_part"], "left").join(overall, ["_votes", "_part"], "left")
            .select(*details.columns, "genre_rank", "overall_rank"))


def books_ranked(details: DataFrame) -> DataFrame:
    """Both ranks of every nominee (see :func:`with_ranks`)."""
    return with_ranks(details).select("category_url", "book_id", "category", "votes", "genre_rank",
                                      "overall_rank")


def rating_sum_by_category(clean: DataFrame) -> DataFrame:
    """Sum (as the source report computes it, not a mean) of average ratings per category."""
    return clean.groupBy("category").agg(
        F.coalesce(F.sum("avg_rating"), F.lit(0.0)).alias("rating_sum"))


def votes_by_category(details: DataFrame) -> DataFrame:
    """Total votes per category text, most popular first."""
    return (details.groupBy("category")
            .agg(F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("total_votes"))
            .orderBy(F.col("total_votes").desc(), "category"))


def repeated_titles(details: DataFrame) -> DataFrame:
    """Every nominee row whose exact title text occurs on two or more rows (NULL matches NULL).

    Titles are counted by a partially aggregated grouping and joined back, so a
    very common title is never gathered into one window partition.
    """
    repeats = (details.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).select(F.col("title").alias("repeated_title")))
    return (details.join(repeats, details["title"].eqNullSafe(repeats["repeated_title"]),
                         "left_semi")
            .select("category_url", "book_id", "title", "category"))


def vote_correlations(details: DataFrame) -> DataFrame:
    """Correlation of votes with the average rating, the rating count and the review count."""
    typed = details.select(
        F.col("votes"),
        F.col("avg_rating").try_cast("double").alias("avg_rating"),
        _digits_number(F.col("ratings")).alias("rating_count"),
        _digits_number(F.col("reviews")).alias("review_count"))
    return typed.agg(
        pearson(F.col("votes"), F.col("avg_rating")).alias("corr_votes_rating"),
        pearson(F.col("votes"), F.col("rating_count")).alias("corr_votes_ratings_count"),
        pearson(F.col("votes"), F.col("review_count")).alias("corr_votes_reviews_count"),
        F.count(F.when(F.col("votes").isNotNull() & F.col("avg_rating").isNotNull(), 1))
        .alias("pairs"))


CATALOG_COLUMNS = ["category", "book_id", "book_url", "title", "author", "avg_rating", "ratings",
                   "reviews", "pages", "publication_date", "kindle_price", "books", "followers",
                   "votes", "genre_rank", "overall_rank", "price", "numeric_pages"]


def catalog(pages: DataFrame, keep=None) -> tuple[DataFrame, DataFrame]:
    """The typed, ranked catalog of nominated books and the report of rejected links.

    ``keep`` (for example :func:`orchard.session.materialize`) is applied to the
    nominee and detail tables, which several outputs read; by default the plan
    stays lazy.
    """
    keep = keep or (lambda df: df)
    fetches = read_crawl(pages)
    nominees = keep(category_nominees(category_links(fetches), fetches))
    details = keep(book_details(nominees, book_fields(fetches)))
    return books_clean(with_ranks(details)).select(*CATALOG_COLUMNS), page_rejects(nominees, fetches)


def write_catalog(pages: DataFrame, out_dir: str) -> tuple[str, str]:
    """Run the whole catalog job and write its two outputs under ``out_dir``.

    The catalog goes to ``out_dir/catalog`` as CSV with a header row (no index
    column); rejected links to ``out_dir/rejects`` as CSV.  Returns both paths.
    The folder must not exist yet, so no earlier output is ever replaced.
    Nominees and book details (one row per nominee) are checkpointed once for both outputs.
    """
    table, rejects = catalog(pages, keep=materialize)
    catalog_path, rejects_path = f"{out_dir}/catalog", f"{out_dir}/rejects"
    export_table(rejects, rejects_path, "csv")
    export_table(table, catalog_path, "csv")
    return catalog_path, rejects_path


CATALOG_CSV_SCHEMA = (
    "category string, book_id string, book_url string, title string, author string, "
    "avg_rating double, ratings string, reviews string, pages string, publication_date date, "
    "kindle_price string, books string, followers string, votes bigint, genre_rank bigint, "
    "overall_rank bigint, price double, numeric_pages double")


def read_catalog(spark, catalog_path: str) -> DataFrame:
    """Read a written catalog back with its declared types; titles may hold line breaks."""
    return read_csv(spark, catalog_path, CATALOG_CSV_SCHEMA, multiline=True)


def page_elements_links(pages: DataFrame) -> DataFrame:
    """Every link (an ``a`` with an ``href``) of every usable page, as element rows."""
    return usable_page_elements(good_fetches(pages), Select("a", has_attr="href"))
