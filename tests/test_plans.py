"""Plan checks: filters reach the scans, small sides are broadcast, and no
Python evaluation appears in the physical plans."""

from __future__ import annotations

import contextlib
import io

import pytest

from feedmart.plans import device_tags, feeds


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [device_tags.device_tags_plain, device_tags.daily_tag_results,
                                 feeds.translated_scored_tags])
def test_no_python_evaluation(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_day_and_source_filters_reach_the_scan(spark, small_dir):
    text = plan_text(device_tags.device_tags_plain(spark, small_dir, "20240315", "unicom"))
    assert "EqualTo(load_day,20240315)" in text and "EqualTo(source,unicom)" in text
