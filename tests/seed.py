"""Small schedule inputs built by the tests, helpers to turn tuples into raw and typed tables, and a
plain planner that works the expected runs out day by day."""

from __future__ import annotations

import datetime as dt

from tickwork.operators.rules import apply_defaults
from tickwork.schemas import RAW_HOLIDAYS, RAW_RULES
from tickwork.sources.tables import typed_holidays, typed_rules

def rule(jid, dom="all", dow="all", hour="6", minute="30", policy="next", workdays="true", active="true",
         cls=None, hier=None, sp=None):
    return (jid, f"rule{jid}", sp or f"sp{jid}", active, workdays, dom, dow, hour, minute, policy, cls, hier)


# One rule for each way to plan: daily, weekly, monthly, from the month's end, and mixtures.
EXAMPLES = [
    rule(1, hour="0,13", minute="5"), rule(2, workdays="false", hour="22"), rule(3, dow="3", policy="prev"),
    rule(4, dow="1,7"), rule(5, dom="9"), rule(6, dom="4,18", policy="prev", hour="7,19", minute="0,20"),
    rule(7, dom="last", hour="23", minute="55"), rule(8, dom="last-2", policy="prev"), rule(9, dom="last+1", dow="6", cls=2, hier=1),
    rule(10, dom="31", policy="none", cls=2, hier=2)]

# Days without work (M/d/yyyy), with a closure of eleven days before the year's end.
HOLIDAYS = ["1/1/2020", "1/20/2020", "3/9/2020", "7/1/2020", "7/2/2020", "10/5/2020", "12/21/2020", "12/22/2020", "12/23/2020",
            "12/24/2020", "12/25/2020", "12/28/2020", "12/29/2020", "12/30/2020"]


def expected_runs(rows, start, end, closed=tuple(HOLIDAYS)):
    """(jid, run_ts) of every planned run, by looking at one day after another."""
    closed = {dt.datetime.strptime(h, "%m/%d/%Y").date() for h in closed}
    one, out = dt.timedelta(days=1), set()
    works = lambda day: day.weekday() < 5 and day not in closed
    near = [d(start) + one * i for i in range(-70, (d(end) - d(start)).days + 71)]
    for jid, _, _, _, workdays, dom, dow, hours, minutes, policy, _, _ in rows:
        days = set()
        for day in near:
            if dom == dow == "all":
                days |= {day} if works(day) or workdays == "false" else set()
                continue
            hit = dow != "all" and str(day.isoweekday() % 7 + 1) in dow.split(",")
            for token in dom.split(",") if dom != "all" else ():
                if token.startswith("last"):
                    from_end = day - one * int(token[4:] or 0)
                    hit |= (from_end + one).day == 1
                else:
                    hit |= day.day == int(token)
            while hit and policy in ("next", "prev") and not works(day):
                day += one if policy == "next" else -one
            days |= {day} if hit else set()
        out |= {(jid, dt.datetime(x.year, x.month, x.day, int(h), int(m))) for x in days if d(start) <= x <= d(end)
                for h in hours.split(",") for m in minutes.split(",")}
    return sorted(out)


def raw_rules(spark, rows):
    return spark.createDataFrame(rows, RAW_RULES)


def rules(spark, rows):
    return apply_defaults(typed_rules(raw_rules(spark, rows)))


def holidays(spark, days=HOLIDAYS):
    rows = [(i + 1, f"h{i + 1}", d) for i, d in enumerate(days)]
    return typed_holidays(spark.createDataFrame(rows, RAW_HOLIDAYS))


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
