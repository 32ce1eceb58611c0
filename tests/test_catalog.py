"""Book catalog jobs over a handful of small pages built here.

The pages, books, authors and numbers below are made up for the test; they
follow the award site's markup closely enough to exercise every selector and
every odd case the crawl is known to contain.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from orchard.functions.statistics import pearson
from orchard.functions.html_select import Field, Records, Select, parse, text_of
from orchard.plans import catalog

SITE = "https://books.test"
T0 = datetime.datetime(2024, 12, 1, 10, 0, 0)

INDEX = """<html><head><script>var s="<div class='mainContentFloat'>";</script></head><body>
<div class="mainContentFloat"><ul class="categoriesList clearFix">
<li><span>No link here</span></li>
<li><a href="/awards/9/fiction-books">
  Fiction &amp; Lit
  <span>12 nominees</span></a></li>
<li><a href="/awards/9/poetry-books">Poetry</a></li>
</ul></div></body></html>"""


def cell(book_id, href=None):
    link = f'<a href="{href}"><img src="x.jpg"></a>' if href else '<img src="x.jpg">'
    return f'<div class="js-tooltipTrigger tooltipTrigger" data-resource-id="{book_id}">{link}</div>'


def vote(text):
    return f'<div class="result"><strong class="uitext result">\n{text}\n</strong></div>'


FICTION = ('<html><body><div class="mainContentFloat">'
           + cell("1", "/book/show/1.One") + vote("12,340 votes")
           + cell("2") + vote("9 votes")
           + cell("3", "/book/show/3.Three") + vote("5 votes")
           + cell("4", "/book/show/4.Four") + vote("5 votes")
           + cell("5", "/book/show/5.Five") + vote("no count")
           + cell("6", "/book/show/6.Six")
           + "</div></body></html>")
POETRY = ('<html><body><div class="mainContentFloat">'
          + cell("1", "/book/show/1.One") + vote("7 votes")
          + "</div></body></html>")


def book(title, rating="4.20", meta="1,234&nbsp;ratings56&nbsp;reviews",
         pages="320 pages, Hardcover", pub="First published July 5, 2022",
         labels=("Want to read", "Kindle $9.99"), info="12&nbsp;books3,456&nbsp;followers"):
    label_html = "".join(f'<span class="Button__labelItem"> {x} </span>' for x in labels)
    return f"""<html><head><style>.t{{content:"<h1 class='Text Text__title1'>x</h1>"}}</style></head>
<body><h1 class="Text Text__title1"> {title} </h1>
<div class="BookPageMetadataSection__contributor"><a><span> Ann </span><span>Author</span></a></div>
<div class="BookPageMetadataSection__ratingStats"><a class="RatingStatistics RatingStatistics__interactive">
<div class="RatingStatistics__rating">{rating}</div>
<div class="RatingStatistics__meta"><span>{meta}</span></div></a></div>
<p data-testid="pagesFormat">{pages}</p><p data-testid="publicationInfo">{pub}</p>
<div>{label_html}</div>
<div class="FeaturedPerson__infoPrimary"><span class="Text Text__body3 Text__subdued">{info}</span></div>
</body></html>"""


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (1, f"{SITE}/awards/9", T0, 200, INDEX),
        (2, f"{SITE}/awards/9/fiction-books", T0, 200, FICTION),
        (3, f"{SITE}/awards/9/poetry-books", T0, 200, POETRY),
        # book 1: a failed fetch, then a good one; the later good page wins
        (4, f"{SITE}/book/show/1.One", T0, 503, "<html>busy</html>"),
        (5, f"{SITE}/book/show/1.One", T0 + datetime.timedelta(minutes=5), 200,
         book("One &amp; Only", meta="1 rating", pages="", labels=("Kindle Unlimited",),
              info="3&nbsp;books11.7k&nbsp;followers")),
        # book 3: two identical re-fetches
        (6, f"{SITE}/book/show/3.Three", T0, 200, book("Same Title")),
        (7, f"{SITE}/book/show/3.Three", T0, 200, book("Same Title")),
        # book 4: same title as book 3, no "First" in its publication text
        (8, f"{SITE}/book/show/4.Four", T0, 200,
         book("Same Title", pub="Published March 2, 2020", rating="n/a")),
        # book 5: only a 404
        (9, f"{SITE}/book/show/5.Five", T0, 404, None),
        # book 6 is never fetched
    ]
    return spark.createDataFrame(
        rows, "page_id bigint, url string, fetched_at timestamp_ntz, status int, html string")


@pytest.fixture(scope="module")
def fetches(pages):
    return catalog.read_crawl(pages)


def test_selector_text_modes():
    root = parse('<div class="a b"><p> x <b>y</b> </p><script>z</script></div>')
    div = Select("div", cls="a").matches
    assert div(root.children[0])
    assert not Select("div", cls="a c").matches(root.children[0])
    assert Select("div", cls="a b").matches(root.children[0])
    assert text_of(root, "pieces") == "xy"
    assert text_of(root, "strip") == "x y"
    assert text_of(root, "raw") == " x y "
    recs = Records(item=Select("p"), fields=(("t", Field(text="strip")),)).read(root)
    assert recs == [{"t": "x y"}]


def test_category_links(fetches):
    rows = catalog.category_links(fetches).orderBy("link_position").collect()
    assert [(r.link_position, r.category, r.hyperlink) for r in rows] == [
        (1, "Fiction & Lit", "/awards/9/fiction-books"),
        (2, "Poetry", "/awards/9/poetry-books"),
    ]
    assert rows[0].category_url == f"{SITE}/awards/9/fiction-books"
    assert rows[0].category_text.startswith("Fiction & Lit\n")


def test_nominees_pair_by_position(fetches):
    links = catalog.category_links(fetches)
    got = {(r.category, r.book_id): (r.book_link, r.votes)
           for r in catalog.category_nominees(links, fetches).collect()}
    assert got == {
        ("Fiction & Lit", "1"): (f"{SITE}/book/show/1.One", 12340),
        ("Fiction & Lit", "3"): (f"{SITE}/book/show/3.Three", 5),
        ("Fiction & Lit", "4"): (f"{SITE}/book/show/4.Four", 5),
        ("Fiction & Lit", "5"): (f"{SITE}/book/show/5.Five", None),
        ("Poetry", "1"): (f"{SITE}/book/show/1.One", 7),
    }


def test_page_rejects(fetches):
    links = catalog.category_links(fetches)
    nominees = catalog.category_nominees(links, fetches)
    got = {r.book_link: (r.reason, r.last_status, r.nominations)
           for r in catalog.page_rejects(nominees, fetches).collect()}
    assert got == {f"{SITE}/book/show/5.Five": ("failed", 404, 1)}


def test_book_fields(fetches):
    got = {r.book_url.rsplit("/", 1)[1]: r for r in catalog.book_fields(fetches).collect()}
    assert set(got) == {"1.One", "3.Three", "4.Four"}
    one, three, four = got["1.One"], got["3.Three"], got["4.Four"]
    assert (one.title, one.author) == ("One & Only", "AnnAuthor")
    assert (one.ratings, one.reviews) == (None, None)
    assert one.pages is None and one.kindle_price == "Kindle Unlimited"
    assert (one.books, one.followers, one.books_count, one.followers_count) == ("3", "117", 3, 11700)
    assert (three.ratings, three.reviews) == ("1,234\u00a0", "56")
    assert (three.pages, three.publication_date) == ("320 pages", "July 5, 2022")
    assert three.kindle_price == "Kindle $9.99"
    assert (three.books, three.followers, three.books_count, three.followers_count) == (
        "12", "3456", 12, 3456)
    assert four.publication_date == "Published March 2, 2020"


def _details(fetches):
    links = catalog.category_links(fetches)
    nominees = catalog.category_nominees(links, fetches)
    return catalog.book_details(nominees, catalog.book_fields(fetches))


def test_details_clean_and_rank(fetches):
    details = _details(fetches)
    assert details.count() == 4
    clean = {(r.category, r.book_id): r for r in catalog.books_clean(details).collect()}
    c3 = clean[("Fiction & Lit", "3")]
    assert (c3.publication_date, c3.avg_rating, c3.price, c3.numeric_pages) == (
        datetime.date(2022, 7, 5), 4.2, 9.99, 320.0)
    c4 = clean[("Fiction & Lit", "4")]
    assert c4.publication_date is None and c4.avg_rating is None
    c1 = clean[("Poetry", "1")]
    assert c1.price is None and c1.numeric_pages is None
    ranks = {(r.category, r.book_id): (r.genre_rank, r.overall_rank)
             for r in catalog.books_ranked(details).collect()}
    # votes: fiction 12340, 5, 5; poetry 7
    assert ranks == {("Fiction & Lit", "1"): (1, 1), ("Fiction & Lit", "3"): (2, 3),
                     ("Fiction & Lit", "4"): (2, 3), ("Poetry", "1"): (1, 2)}


def test_mean_tie_rank_example(spark):
    df = spark.createDataFrame(
        [(f"u{i}", str(i), "c", v) for i, v in enumerate([9, 9, 5, 5, 5, 1, None])],
        "category_url string, book_id string, category string, votes bigint")
    got = sorted((r.votes or -1, r.genre_rank, r.overall_rank)
                 for r in catalog.books_ranked(df).collect())
    assert got == [(-1, None, None), (1, 6, 6), (5, 4, 4), (5, 4, 4), (5, 4, 4),
                   (9, 1, 1), (9, 1, 1)]


def test_reports(fetches):
    details = _details(fetches)
    titles = sorted(r.book_id for r in catalog.repeated_titles(details).collect())
    # book 1 sits in two categories, so its title is on two rows as well
    assert titles == ["1", "1", "3", "4"]
    votes = [(r.category, r.total_votes) for r in catalog.votes_by_category(details).collect()]
    assert votes == [("Fiction & Lit", 12350), ("Poetry", 7)]
    sums = {r.category: r.rating_sum
            for r in catalog.rating_sum_by_category(catalog.books_clean(details)).collect()}
    assert sums == {"Fiction & Lit": pytest.approx(8.4), "Poetry": pytest.approx(4.2)}
    corr = catalog.vote_correlations(details).collect()[0]
    # three rows carry both votes and a rating: (12340, 4.2), (5, 4.2), (7, 4.2) -> constant side
    assert corr.pairs == 3 and corr.corr_votes_rating is None


def test_correlation_matches_numpy(spark):
    import numpy as np
    xs = [1.0, 2.0, 4.0, 7.0, None, 11.0]
    ys = [2.0, 1.0, 5.0, None, 3.0, 9.0]
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    got = df.agg(pearson(df.x, df.y).alias("c")).collect()[0].c
    pairs = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    want = np.corrcoef(*zip(*pairs))[0, 1]
    assert got == pytest.approx(want)


def test_write_catalog_round_trip(spark, pages, tmp_path):
    table, _ = catalog.catalog(pages)
    catalog_path, rejects_path = catalog.write_catalog(pages, str(tmp_path / "run"))
    back = catalog.read_catalog(spark, catalog_path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))
    rejects = spark.read.option("header", True).csv(rejects_path).collect()
    assert [r.reason for r in rejects] == ["failed"]


def test_page_elements(pages):
    from orchard.operators.pages import usable_page_elements
    rows = (usable_page_elements(pages, Select("a", has_attr="href"),
                                 within=(Select("div", cls="mainContentFloat"),))
            .where(F.col("page_id") == 2).orderBy("position").collect())
    assert [r.attributes["href"] for r in rows] == [
        "/book/show/1.One", "/book/show/3.Three", "/book/show/4.Four", "/book/show/5.Five",
        "/book/show/6.Six"]
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]


def test_ranks_match_brute_force_with_null_categories(spark):
    rows = [("a", 3), ("a", 3), ("a", 1), (None, 3), (None, 2), (None, None), ("b", None),
            ("b", 7), (None, 2), ("a", 7)]
    df = spark.createDataFrame(
        [(f"u{i}", str(i), c, v) for i, (c, v) in enumerate(rows)],
        "category_url string, book_id string, category string, votes bigint")

    def mean_tie(values, v):
        if v is None:
            return None
        ahead = sum(1 for x in values if x is not None and x > v)
        ties = sum(1 for x in values if x == v)
        return ahead + (ties + 1) // 2

    want = sorted(
        (str(i), mean_tie([v2 for c2, v2 in rows if c2 == c], v), mean_tie([v2 for _, v2 in rows], v))
        for i, (c, v) in enumerate(rows))
    got = sorted((r.book_id, r.genre_rank, r.overall_rank)
                 for r in catalog.books_ranked(df).collect())
    assert got == want


def test_ranks_match_brute_force_over_many_values(spark):
    import random
    rnd = random.Random(7)
    # one category holds most rows and far more distinct values than sketch ranges
    rows = [(rnd.choice(["big"] * 8 + ["small", None]), rnd.choice([None] + list(range(400))))
            for _ in range(3000)]
    df = spark.createDataFrame(
        [(f"u{i}", str(i), c, v) for i, (c, v) in enumerate(rows)],
        "category_url string, book_id string, category string, votes bigint")

    def ranks_of(values):
        counts = {}
        for v in values:
            if v is not None:
                counts[v] = counts.get(v, 0) + 1
        out, ahead = {}, 0
        for v in sorted(counts, reverse=True):
            out[v] = ahead + (counts[v] + 1) // 2
            ahead += counts[v]
        return out

    overall = ranks_of([v for _, v in rows])
    genre = {c: ranks_of([v for c2, v in rows if c2 == c]) for c in {c for c, _ in rows}}
    want = sorted((str(i), genre[c].get(v), overall.get(v)) for i, (c, v) in enumerate(rows))
    got = sorted((r.book_id, r.genre_rank, r.overall_rank)
                 for r in catalog.books_ranked(df).collect())
    assert got == want
