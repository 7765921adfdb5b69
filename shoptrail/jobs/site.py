"""Jobs that build site-wide reports from log files."""

from datetime import timedelta

from shoptrail.jobs.run import Run
from shoptrail.plans import site
from shoptrail.plans.logins import FAILURE_WINDOW
from shoptrail.plans.orders import SHORT_PAY_DEADLINE
from shoptrail.plans.site import STATIC_PREFIX, VISIT_GAP
from shoptrail.sources.formats import ACCESS, BEHAVIOR, LOGIN, ORDER
from shoptrail.sources.readers import Source


def page_flow(
    run: Run,
    source: Source,
    *,
    gap: timedelta = VISIT_GAP,
    static_prefix: str = STATIC_PREFIX,
) -> None:
    """Write the entry pages, page transitions and exit pages of the sessions in an access log to ``moves``."""
    run.require(streaming=False)
    run.save(
        "moves",
        site.compute_page_flow(
            run.read(source, ACCESS, reread=True), gap, static_prefix
        ),
    )


def hourly_report(
    run: Run,
    access: Source,
    behavior: Source,
    logins: Source,
    orders: Source,
    *,
    fails_within: timedelta = FAILURE_WINDOW,
    pay_within: timedelta = SHORT_PAY_DEADLINE,
) -> None:
    """Write each hour's web hits, page views, visitors, login warnings and order timeouts to ``report``."""
    run.require(streaming=False)
    sources = (access, ACCESS), (behavior, BEHAVIOR), (logins, LOGIN), (orders, ORDER)
    log_dfs = [
        run.read(source, event_type, reread=event_type is not ACCESS)
        for source, event_type in sources
    ]
    run.save("report", site.build_hourly_report(*log_dfs, fails_within, pay_within))
