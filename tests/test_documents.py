"""Check that the documentation stays in sync with the code."""

import re
from pathlib import Path

from rollbook.jobs import JOBS

ROOT = Path(__file__).parents[1]


def parse_job_catalogue() -> dict[str, list[str]]:
    """Return the columns documented for each job in docs/jobs.md."""
    text = (ROOT / "docs/jobs.md").read_text("utf-8")
    rows = re.findall(r"^\| \[`(\w+)`\].* \| (.*) \|$", text, re.M)
    return {job: columns.split(", ") for job, columns in rows}


def test_link_targets_exist():
    for document in (ROOT / "README.md", *ROOT.glob("docs/*.md")):
        for target in re.findall(r"\]\(([^)]+)\)", document.read_text("utf-8")):
            assert (
                document.parent / target
            ).exists(), f"{document.name} links to {target}"
