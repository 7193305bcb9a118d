"""The jobs and reports, each a function of DataFrames plus a ``build_*`` wrapper reading a source folder.

* :mod:`~pollfacts.plans.sessions` - normalised, usable and expanded sessions
* :mod:`~pollfacts.plans.activity` - activity per entity, target, transaction and day
* :mod:`~pollfacts.plans.schedules` - unified schedules, matches, punctuality, delays, refresh facts
* :mod:`~pollfacts.plans.punctuality` - what each schedule's polls add up to
* :mod:`~pollfacts.plans.timeliness` - crediting events to sessions, and the reports built on it
* :mod:`~pollfacts.plans.quality` - repeated exports, links, coverage, gaps and streaks
* :mod:`~pollfacts.plans.timeline` - the story of one container, and which channel tells its news first
* :mod:`~pollfacts.plans.planning` - what polls yield, and what other intervals would cost
* :mod:`~pollfacts.plans.backlog`, :mod:`~pollfacts.plans.freshness` - overdue refreshes and fresh news per day
* :mod:`~pollfacts.plans.quarantine` - source rows that break the rules, set aside
* :mod:`~pollfacts.plans.changes` - facts that a new export adds or restates
* :mod:`~pollfacts.plans.upsert` - merging new exports into stored facts
* :mod:`~pollfacts.plans.build` - the daily build of the five fact tables
"""
