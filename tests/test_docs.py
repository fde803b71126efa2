import inspect
import re
from pathlib import Path

from blotter.plans.catalog import get_all_jobs


def test_documented_jobs_match_catalog():
    jobs_markdown = (Path(__file__).parents[1] / "docs/jobs.md").read_text(
        encoding="utf-8"
    )
    documented = dict(re.findall(r"(?m)^\| `(\w+)`.*? \| (.*) \|$", jobs_markdown))
    assert documented == {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in get_all_jobs().items()
    }
