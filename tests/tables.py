"""Small hand-built payment tables for tests."""

import datetime as dt
from decimal import Decimal

from cardlens.sources import schemas
from cardlens.sources.tables import PaymentTables

T0 = dt.datetime(2025, 3, 3, 12, 0, 0)


def merchant(mid, mcc="5411", name=None, desc="Grocery", category="Retail", ticket=None, risk="Low"):
    return (mid, name or f"M{mid}", mcc, desc, category, ticket, risk)


def auth(aid, mid, card="411111******1111", amount="10.00", status="APPROVED", time=T0, mcc="5411"):
    return (aid, mid, card, mcc, None if amount is None else Decimal(amount), status, time)


def fraud(fid, aid, ftype="card_not_present", score=90, reason="rule", time=T0):
    return (fid, aid, ftype, score, reason, time)


def settlement(aid, amount="10.00", currency="USD", date=dt.date(2025, 3, 5), status="SETTLED", fee="0.10"):
    return (aid, None if amount is None else Decimal(amount), currency, date, status, None if fee is None else Decimal(fee))


def tables(spark, merchants=(), auths=(), frauds=(), settlements=(), requests=None, questions=None, blocked=()):
    return PaymentTables(
        merchants=spark.createDataFrame(list(merchants), schemas.MERCHANTS),
        auths=spark.createDataFrame(list(auths), schemas.AUTHORIZATIONS),
        frauds=spark.createDataFrame(list(frauds), schemas.FRAUD_EVENTS),
        settlements=spark.createDataFrame(list(settlements), schemas.SETTLEMENTS),
        requests=None if requests is None else spark.createDataFrame(list(requests), schemas.AGENT_REQUESTS),
        questions=None if questions is None else spark.createDataFrame(list(questions), schemas.QUESTIONS),
        blocked=spark.createDataFrame(list(blocked), schemas.BLOCKED),
    )
