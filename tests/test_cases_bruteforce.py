"""The case-file parser against Python's json module."""

import json

import pytest

from offerlab.plans import golden
from offerlab.sources.tables import read

FIELDS = ["age", "contact", "poutcome", "previously_contacted", "euribor3m", "default", "loan", "marital", "job",
          "education"]


@pytest.fixture(params=["tables_dir", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def test_cases_match_json_module(spark, root):
    want = {}
    for r in read(spark, root, "golden_case_lines").collect():
        t = r.line.strip()
        if not t or t.startswith("//"):
            continue
        o = json.loads(r.line)
        a = o.get("assertion") or {}
        want[r.line_no] = (o.get("case_id"), o.get("category"), o.get("description", ""),
                           tuple((o.get("context") or {}).get(f) for f in FIELDS), a.get("type"),
                           tuple(a.get("arm_ids") or []), float(o.get("expected_reward_min", 0.0)),
                           o.get("justification", ""))
    got = {r.line_no: (r.case_id, r.category, r.description, tuple(r.context[f] for f in FIELDS), r.assertion_type,
                       tuple(r.arm_ids), r.expected_reward_min, r.justification)
           for r in golden.cases_jsonl(spark, root).collect()}
    assert got == want
