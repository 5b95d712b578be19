"""Search over the labelled dashboard lists.

Each search keeps the rows of a finished list whose labels contain the text
(literal, case-insensitive); figures such as ranks and shares keep the values
computed before filtering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardlens.operators import customers, fraud, industry, rules
from cardlens.operators.filters import search
from cardlens.sources.tables import PaymentTables


def search_recommendations(t: PaymentTables, text: str) -> DataFrame:
    """Recommendations whose type or priority contains ``text``."""
    return search(rules.recommendations(t), text, ["type", "priority"])


def search_alerts(t: PaymentTables, text: str) -> DataFrame:
    """Alerts whose title or type contains ``text``."""
    return search(rules.merchant_alerts(t), text, ["title", "type"])


def search_fraud_breakdown(t: PaymentTables, text: str) -> DataFrame:
    """Fraud breakdown rows whose type or label contains ``text``."""
    return search(fraud.fraud_breakdown(t), text, ["fraud_type", "label"])


def search_category_insights(t: PaymentTables, text: str) -> DataFrame:
    """Top-category rows whose category or code contains ``text``; ranks are kept."""
    return search(industry.category_insights(t), text, ["category", "mcc"])


def search_segment_shares(t: PaymentTables, text: str) -> DataFrame:
    """Segment rows whose label contains ``text``; shares are those before filtering."""
    return search(customers.segment_shares(t), text, ["segment"])
