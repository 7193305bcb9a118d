"""pollfacts: fact tables about a container-polling system, built on Spark.

The polling system runs *sessions* (one polling attempt of an entity at a
target, over a channel), follows *refresh schedules*, and records *container
events*.  The jobs in :mod:`pollfacts.plans` turn the raw exports of those
systems into fact tables:

* session activity per entity, target and channel,
* sessions expanded to the transactions they cover,
* refresh-schedule punctuality, refresh rate and delay,
* the session credited with finding each event, and the one before it.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
