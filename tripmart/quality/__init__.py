"""Declarative data-quality checks, and audits that report the effects of the cleaning rules."""
