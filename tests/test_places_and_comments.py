"""Locations, distances, stays, city spellings, baskets and comment words: by hand and against reference SQL."""

from decimal import Decimal

import pytest

from mercato.operators import baskets, comments, places_sql
from mercato.plans import jobs
from mercato.sources.schemas import RAW_SCHEMAS
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck_over

CASES = {
    "delivery_by_distance": (jobs.delivery_by_distance, places_sql.DELIVERY_BY_DISTANCE_SQL),
    "person_place_history": (jobs.person_place_history, places_sql.PERSON_PLACE_HISTORY_SQL),
    "city_spelling_directory": (jobs.city_spelling_directory, places_sql.CITY_SPELLING_DIRECTORY_SQL),
    "categories_bought_together": (jobs.categories_bought_together, places_sql.CATEGORIES_BOUGHT_TOGETHER_SQL),
    "review_complaint_words": (jobs.review_complaint_words, places_sql.REVIEW_COMPLAINT_WORDS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    con = duck_over(data_dir(scale))
    con.execute(f"CREATE VIEW geolocation AS SELECT * FROM '{data_dir(scale)}/geolocation.parquet'")
    assert_same_rows(job(spark, data_dir(scale)), con, sql)


def _points(spark, rows):
    rows = [(p, None if a is None else Decimal(a), None if b is None else Decimal(b), "x", "SP") for p, a, b in rows]
    return spark.createDataFrame(rows, RAW_SCHEMAS["geolocation"])


def test_lift_of_two_categories(spark):
    orders = [("lighting", "gardening")] * 4 + [("lighting", "lighting")] * 6 + [("gardening",)] * 16 + [("other",)] * 74
    products = spark.createDataFrame([(c, c) for c in ("lighting", "gardening", "other")], "product_id string, category_english string")
    items = spark.createDataFrame([(f"o{i}", c) for i, held in enumerate(orders) for c in held], "order_id string, product_id string")
    assert [tuple(r) for r in baskets.categories_bought_together(items, products).collect()] == [("gardening", "lighting", 20, 10, 4, 2.0)]


def test_words_count_once_per_review_whatever_their_encoding(spark):
    made_up = [(1, "Não", "não chegou, NÃO!"), (2, None, "não"), (5, "ok", None), (4, None, "nao 1"), (3, "não", None), (1, "!", None)]
    reviews = spark.createDataFrame(made_up, "review_score int, review_comment_title string, review_comment_message string")
    assert sorted(map(tuple, comments.review_complaint_words(reviews, min_reviews=1).collect())) == [
        ("chegou", 1, 0, 50.0, 0.0), ("nao", 0, 1, 0.0, 50.0), ("não", 2, 0, 100.0, 0.0), ("ok", 0, 1, 0.0, 50.0)]
