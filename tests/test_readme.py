"""Tests that the README examples work as written."""

import re
from pathlib import Path

from millrace.cli import load_settings
from millrace.sources.live_api import PagedApi

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def extract_code_blocks(language):
    return re.findall(f"```{language}\n(.*?)```", README, re.DOTALL)


def test_settings_example_loads(tmp_path):
    path = tmp_path / "millrace.toml"
    path.write_text(extract_code_blocks("toml")[0])
    # The token is a dummy value.
    assert PagedApi(token="made-up", **load_settings(path, "prod")["api"]).readers == 16
