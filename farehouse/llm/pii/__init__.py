"""Finding and redacting personal data with built-in expressions only.

Loose patterns propose overlapping spans (``kinds``, ``candidates``), boosted trees weigh each one's
format and context (``examples``, ``model``), and those above a calibrated threshold are redacted
together with the spans that strict patterns and checksums make certain (``redaction``).
"""
