"""Spark pipelines that turn raw examination mark sheets into results, backlogs and reports."""

from markledger.settings import Settings

__all__ = ["Settings"]
