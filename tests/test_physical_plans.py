"""Tests for the physical plan properties that determine how jobs scale on a large cluster."""

import re

import pytest

from tests.builders import document, frame
from tremorline.operators import coverage, network, relocation
from tremorline.operators.augment import copy_into_batches
from tremorline.operators.catalog import audit_catalog
from tremorline.operators.documents import parse_archive_events
from tremorline.operators.locate import FIELDS_READ, locate, locate_on_grid
from tremorline.operators.templates import fill_templates, to_templates
from tremorline.runtime import checkpointed
from tremorline.sources.tables import load_table


@pytest.fixture
def table(spark, small_dir):
    return lambda name: load_table(spark, small_dir, name)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("method", [0, 1, 2])
def test_methods_parse_each_line_once_and_never_shuffle_by_station(
    table, plan_of, method
):
    events = parse_archive_events(table("archive_lines"), *FIELDS_READ[method])
    plan = plan_of(locate(events, table("stations"), method))
    assert plan.count("from_json") == 1
    assert (
        count_shuffles(plan)
        == plan.count("Exchange hashpartitioning(event_id")
        == min(method, 1)
    )
    assert not re.search("Sort|Window", plan)


def test_per_row_grid_location_does_not_shuffle(table, plan_of):
    events = parse_archive_events(table("archive_lines"), *FIELDS_READ[2])
    assert "Exchange" not in plan_of(
        locate_on_grid(events, table("stations"), each_row=True)
    )


def test_catalog_locators_prune_unused_pick_fields(table, plan_of):
    located = relocation.locate_robust(table("quakes"), table("stations"))
    pruned_schema = (
        "observations:array<struct<station:string,phase:string,arrival_time:double>>>"
    )
    assert f"longitude:double,{pruned_schema}" in plan_of(located, "formatted")
    assert "Exchange" not in plan_of(located)


def test_audits_prune_unused_pick_fields(table, plan_of):
    quakes = table("quakes")
    stations = table("stations")
    for result in (
        audit_catalog(quakes),
        network.audit_stations(quakes, stations),
        coverage.detection_rates(quakes, stations),
    ):
        assert "first_motion" not in plan_of(result, "formatted")


def test_ranking_applies_window_group_limit_before_shuffle(table, plan_of):
    usage = network.station_usage(table("quakes"), table("stations"))
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of(network.rank_stations(usage))
    )


def test_copies_sample_dropped_pick_once_and_avoid_string_replace(spark, plan_of):
    templates = checkpointed(
        to_templates(frame(spark, [(document(1),)], "json_text string"))
    )
    plan = plan_of(fill_templates(copy_into_batches(templates, [19800101])))
    [sampling_step] = [step for step in plan.splitlines() if "dropped pick" in step]
    assert "lambda" not in sampling_step
    assert "replace(" not in plan
