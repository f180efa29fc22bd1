"""Screens and leaderboards with thresholds small enough that the test data passes them."""

import pytest

from tests.oracle import assert_matches_sql
from viewlens.plans import discovery, weekly


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_lower_thresholds_match_sql(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    n = assert_matches_sql(
        discovery.popular_uncompleted_contents(spark, root, min_views=100),
        root,
        discovery.POPULAR_UNCOMPLETED_CONTENTS_SQL.replace("> 5000", "> 100"),
    )
    n += assert_matches_sql(
        discovery.popular_uncompleted_channels(spark, root, min_views=300),
        root,
        discovery.POPULAR_UNCOMPLETED_CHANNELS_SQL.replace("> 100000", "> 300"),
    )
    n += assert_matches_sql(
        weekly.top_tag_by_completion(spark, root, min_complete=5),
        root,
        weekly.TOP_TAG_BY_COMPLETION_SQL.replace("> 100", "> 5"),
    )
    assert n > 0


@pytest.mark.parametrize("tag", ["device", "city", "channelName"])
def test_other_tag_columns_match_sql(spark, data_dir, tag):
    root = f"{data_dir}/sf0.01"
    for job, sql in (
        (weekly.top_tag_by_views, weekly.TOP_TAG_BY_VIEWS_SQL),
        (weekly.top_tag_by_viewtime, weekly.TOP_TAG_BY_VIEWTIME_SQL),
        (weekly.top_tag_by_user_viewtime, weekly.TOP_TAG_BY_USER_VIEWTIME_SQL),
    ):
        assert assert_matches_sql(job(spark, root, tag=tag), root, sql.replace("category", tag)) > 0


def test_completion_boards_with_lower_threshold(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    total = 0
    for job, sql in (
        (discovery.top_content_completion, discovery.TOP_CONTENT_COMPLETION_SQL),
        (discovery.top_genre_completion, discovery.TOP_GENRE_COMPLETION_SQL),
        (discovery.top_channel_completion, discovery.TOP_CHANNEL_COMPLETION_SQL),
    ):
        total += assert_matches_sql(job(spark, root, min_complete=5), root, sql.replace("> 100", "> 5"))
    assert total > 0
