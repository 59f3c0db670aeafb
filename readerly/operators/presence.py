"""Who is online, and which follow notifications reached their receiver live.

Presence comes from socket events in seq order. A register makes its socket
the actor's current socket and ties the socket to the actor (replacing any
earlier user of that socket). A disconnect of socket ``s`` clears the current
socket of the user tied to ``s``, but only while that user's current socket is
still ``s``.

Batch form, in two as-of passes:

1. per socket, a disconnect is resolved to the user of the latest earlier
   register of that socket (running ``last`` over the socket's events);
2. per user, the current socket at any seq is the value set by the latest
   earlier register (its socket) or clearing disconnect (none). A disconnect
   clears when the latest earlier register of that user was for the same
   socket. Follow notifications are placed in the same per-user sequence and
   read the state in force just before their seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerly.functions.ranking import keyed_last
from readerly.sources.events import PRESENCE_ACTIONS, commands


def presence_changes(
    events: DataFrame, order: tuple[str, ...] = ("seq",), ties: DataFrame | None = None
) -> DataFrame:
    """Presence events resolved to users: the ``order`` columns, user_id, kind
    ('register' or 'disconnect') and socket_id. Disconnects of sockets never
    registered before resolve to no user and are dropped. ``ties`` (socket_id,
    user_id) carries socket owners from earlier input; its rows sort first."""
    p = commands(events, PRESENCE_ACTIONS).select(
        *dict.fromkeys([*order, "seq"]), "action", "actor_id", "socket_id"
    ).withColumn("__carried", F.lit(False))
    if ties is not None:
        first = [F.lit(None).cast(p.schema[c].dataType).alias(c) for c in dict.fromkeys([*order, "seq"])]
        carried = ties.select(
            *first, F.lit("socket_register").alias("action"), F.col("user_id").alias("actor_id"), "socket_id",
            F.lit(True).alias("__carried"),
        )
        p = carried.unionByName(p)
    per_socket = Window.partitionBy("socket_id").orderBy(
        *[F.col(c).asc_nulls_first() for c in order]
    ).rowsBetween(Window.unboundedPreceding, -1)
    tied = F.last(F.when(F.col("action") == "socket_register", F.col("actor_id")), True).over(per_socket)
    resolved = p.withColumn(
        "user_id", F.when(F.col("action") == "socket_register", F.col("actor_id")).otherwise(tied)
    )
    return resolved.where(F.col("user_id").isNotNull() & F.col("socket_id").isNotNull() & ~F.col("__carried")).select(
        *dict.fromkeys([*order, "seq"]),
        "user_id",
        F.when(F.col("action") == "socket_register", "register").otherwise("disconnect").alias("kind"),
        "socket_id",
    )


def deliveries(
    changes: DataFrame, notes: DataFrame, order: tuple[str, ...] = ("seq",), current: DataFrame | None = None
) -> DataFrame:
    """Judge each notification (``order`` columns, seq, ordinal, receiver_id)
    against its receiver's presence just before it in ``order``. ``current``
    (user_id, socket_id) carries each user's socket from earlier input."""
    keys = list(dict.fromkeys([*order, "seq"]))
    ev = changes.select(*keys, "user_id", "kind", "socket_id", F.lit(None).cast("int").alias("ordinal"))
    if current is not None:
        ev = current.select(
            *[F.lit(None).cast(ev.schema[c].dataType).alias(c) for c in keys], "user_id",
            F.lit("register").alias("kind"), "socket_id", F.lit(None).cast("int").alias("ordinal"),
        ).unionByName(ev)
    q = notes.select(
        *keys, F.col("receiver_id").alias("user_id"), F.lit("query").alias("kind"),
        F.lit(None).cast("string").alias("socket_id"), F.col("ordinal").cast("int").alias("ordinal"),
    )
    rows = ev.unionByName(q).withColumn("__ord", F.coalesce("ordinal", F.lit(0)))
    # A much-followed account receives many notifications: the per-user
    # running values are computed across tasks when the user is hot.
    by = [*keys, "__ord"]
    rows = rows.withColumn("__reg", F.when(F.col("kind") == "register", F.col("socket_id")))
    rows = keyed_last(rows, ["user_id"], by, "__reg", "last_register")
    setting = (
        F.when(F.col("kind") == "register", F.struct(F.col("socket_id").alias("s")))
        .when(
            (F.col("kind") == "disconnect") & (F.col("last_register") == F.col("socket_id")),
            F.struct(F.lit(None).cast("string").alias("s")),
        )
    )
    rows = rows.withColumn("setting", setting)
    rows = keyed_last(rows, ["user_id"], by, "setting", "__current").withColumn("current", F.col("__current")["s"])
    return rows.where(F.col("kind") == "query").select(
        "seq", "ordinal", F.col("user_id").alias("receiver_id"),
        F.col("current").isNotNull().alias("delivered"), F.col("current").alias("socket_id"),
    )


def live_deliveries(events: DataFrame, follow_notifications: DataFrame) -> DataFrame:
    """For every 'follow' and 'unfollow' notification: whether its receiver had
    a current socket just before it, and which."""
    notes = follow_notifications.where(F.col("type").isin("follow", "unfollow")).select("seq", "ordinal", "receiver_id")
    return deliveries(presence_changes(events), notes)
