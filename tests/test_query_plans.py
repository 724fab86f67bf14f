"""Physical plan regression tests for queries where a small change could add a scan, a shuffle or task skew."""

import re

import pytest

from reelatlas import Settings
from reelatlas.operators import feeds
from reelatlas.operators.tfidf import TextModel
from reelatlas.plans import catalog, lookups, records
from reelatlas.sources.pages import decode_responses, explode_page_records
from reelatlas.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_popular_feed_pushes_down_vote_filter_and_avoids_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(catalog.popular_feed(spark, tiny_dir))
    assert "GreaterThanOrEqual(vote_count,1000)" in plan
    assert (
        count_plan_nodes(plan, "TakeOrderedAndProject"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 0)


def test_title_jobs_prune_overview_column(spark, tiny_dir, plan_of):
    for job in (catalog.ambiguous_titles, lookups.resolve_titles, records.feed_overlap):
        assert "overview" not in plan_of(job(spark, tiny_dir))


def test_response_body_is_parsed_once_despite_downstream_filters(
    spark, tiny_dir, plan_of
):
    decoded = decode_responses(read_table(spark, tiny_dir, "feed_responses")).filter(
        "verdict = 'ok'"
    )
    plan = plan_of(explode_page_records(decoded).filter("film_id > 0"))
    assert (plan.count("parseJson"), count_plan_nodes(plan, "Exchange")) == (1, 0)


def test_vectorize_tokenizes_once_without_shuffle_or_python_udfs(
    spark, tiny_dir, plan_of
):
    films = read_table(spark, tiny_dir, "films")
    model = TextModel.fit(films, [], 50)
    plan = plan_of(
        model.term_weights(model.vectorize(films).filter("size(vector.indices) > 0"))
    )
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_hot_keys_are_reduced_before_shuffle(spark, tiny_dir, plan_of):
    assert "partial_min_by" in plan_of(records.merge_feed_records(spark, tiny_dir))
    by_year_plan = plan_of(
        feeds.build_recent_feed_by_year(
            read_table(spark, tiny_dir, "films"), Settings()
        )
    )
    assert "row_number(), 100, Partial" in by_year_plan
