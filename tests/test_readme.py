"""Tests for the README example."""

from __future__ import annotations

import re
from pathlib import Path


def test_readme_example_loads_custom_vault(spark, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)

    exec(example, {})

    assert re.search(r"7\|/home\|2024-05-01 10:00:00", capsys.readouterr().out)
