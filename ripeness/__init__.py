"""Software package maturity analytics on Apache Spark, from registry dump ingestion to reporting."""

from ripeness.config import ShortlistRules, SpamRule, Study
from ripeness.plans.registry import Registry
from ripeness.sources.dump import Dump

__all__ = ["Dump", "Registry", "ShortlistRules", "SpamRule", "Study"]
