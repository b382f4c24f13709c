"""The rule set type, which declares the rules an audit job checks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.sources.extract import Extract


class RuleSet(NamedTuple):
    """A group of rules that share scans and joins. ``rules`` lists them all so reports can include passing rules."""

    section: str
    find_violations: Callable[[Extract], DataFrame]
    rules: Sequence[str]
