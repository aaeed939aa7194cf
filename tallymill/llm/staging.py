"""Re-exports of the helpers that the corpus operators use to stage intermediate tables."""

from tallymill.sources.staging import SHUFFLE_CLEANUP, Stage, staging

__all__ = ["SHUFFLE_CLEANUP", "Stage", "staging"]
