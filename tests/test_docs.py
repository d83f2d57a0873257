"""Test that the documentation stays in sync with the code."""

import re
import shutil
from pathlib import Path

from tallyhouse.catalog import discover_queries, get_query_summary

ROOT = Path(__file__).parent.parent


def test_catalog_lists_every_query_with_its_summary():
    documented_queries = re.findall(
        r"^\| `(\w+)` \| (.*) \| .* \|$",
        (ROOT / "docs" / "queries.md").read_text("utf-8"),
        re.M,
    )
    assert documented_queries == [
        (name, get_query_summary(query).replace("``", "`"))
        for name, query in discover_queries().items()
    ]


def test_readme_examples_run(spark, odd_dir, tmp_path):
    shutil.copytree(odd_dir, tmp_path / "data")
    examples = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text("utf-8"), re.S
    )
    namespace = {}
    exec("\n".join(examples).replace('"data/', f'"{tmp_path}/data/'), namespace)
    assert namespace["silver"].count() == namespace["star"].facts.count() > 0
