"""Run the LLM jobs through the CLI and check their physical plans for cross joins and Python UDFs."""

import re

import pytest

from backlot.cli import build_parser, main
from backlot.llm.jobs import JOBS
from tests.support import stored

JOBS_WITHOUT_PYTHON_UDFS = {
    "document_contamination",
    "document_shards",
    "formatted_conversations",
    "leaked_passages",
    "mixed_documents",
    "personal_data",
    "url_verdicts",
}


@pytest.mark.parametrize("job", JOBS)
def test_job_saves_result_without_cross_join(spark, sample, tmp_path, plans, job):
    name = job.__name__
    main([name, sample, "--save", f"{tmp_path}/result"], build_parser({name: job}))
    assert stored(tmp_path / "result", name)
    assert not re.search("CartesianProduct|NestedLoopJoin", "".join(plans))
    assert bool(re.search("Python|InArrow|InPandas", "".join(plans))) == (
        name not in JOBS_WITHOUT_PYTHON_UDFS
    )
