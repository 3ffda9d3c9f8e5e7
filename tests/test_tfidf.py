"""TF-IDF: the worked example, the norm law and top terms."""

import math

import pytest
from postpulse.plans import classify


@pytest.mark.parametrize("job, key", [("fit_vocabulary", "term"), ("tfidf_weights", None), ("top_terms", None),
                                      ("community_top_terms", "community")])
def test_no_task_gathers_the_terms_of_many_posts(spark, small_dir, capsys, job, key):
    """Groups, sorts and windows by post hold all terms that a task reads; only small groups by term or community stay."""
    getattr(classify, f"run_{job}")(spark, small_dir).explain()
    plan = capsys.readouterr().out
    gathered = [line for line in plan.splitlines() if any(step in line for step in ("Aggregate(keys=[id#", "Window [", "Sort [id#"))]
    assert all(key and f"[{key}#" in line for line in gathered), gathered
