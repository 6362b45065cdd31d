"""Tests for pages and exports built from the serving stores, including the effect of later updates."""

import json

import pytest

from reelwise.model.settings import AlsSettings
from reelwise.operators.lists import flatten_lists
from reelwise.plans import catalog
from reelwise.plans.serving import Stores, export_collections, serve_pages
from reelwise.queries import serving, users_sql
from reelwise.queries.loading import CATALOG_INPUTS, load_saved_model
from tests.building import timestamp_at, make_df
from tests.comparing import assert_matches_sql, to_pandas

NEW_USER_ID = 987_654_321


def test_serves_all_page_sections_for_users_with_browse_requests(spark, any_dir):
    pages = serving.serve_stored_pages(
        spark, any_dir, AlsSettings(4, 2, blocks=2)
    ).checkpoint()
    columns = "user_id, section, position, movie_id, title, value::INT AS stars"
    expected_sql = f"""FROM (SELECT {columns} FROM ({users_sql.HOME_PAGES_SQL})
                       UNION ALL SELECT {columns} FROM ({users_sql.USER_REPORT_SQL}))
                 SEMI JOIN browse_requests USING (user_id) WHERE section <> 'recommended'"""
    assert_matches_sql(
        pages.where("prediction IS NULL").drop("prediction"), expected_sql, any_dir
    )
    recs = to_pandas(pages.where("section = 'recommended'")).sort_values("position")
    assert recs.stars.isna().all() and recs.position.between(1, 8).all()
    assert recs.groupby("user_id").prediction.is_monotonic_decreasing.all()
