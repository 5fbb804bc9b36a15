"""Tests that each package depends only on lower layers."""

import re
from pathlib import Path

import pytest

import sluicebox

LAYERS = ["functions", "operators", "sources", "sinks", "plans", "streaming"]


@pytest.mark.parametrize("layer", LAYERS)
def test_layer_does_not_import_higher_layers(layer):
    higher_layers = LAYERS[LAYERS.index(layer) + 1 :]
    for path in (Path(sluicebox.__file__).parent / layer).rglob("*.py"):
        imported = re.findall(
            r"^from sluicebox\.(\w+)", path.read_text(encoding="utf-8"), re.M
        )
        assert not set(imported) & set(higher_layers), path
