import re

import pytest

from candlemill import cli
from candlemill.queries import discover_queries
from tests.building import at


@pytest.mark.parametrize(
    "command",
    ["expire --now 2025-03-11T20:05", "rebuild bonds", "query nothing --input ."],
)
def test_rejects_invalid_arguments_before_spark_starts(command):
    with pytest.raises(SystemExit):
        cli.main(command.split())
