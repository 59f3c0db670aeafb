"""readerly: set-based Spark jobs for a book-review social site.

The site's database answers one user or one book per request. These jobs answer
for every user and every book at once: rating statistics, catalogue resolution
and search, feeds, paged listings, genre recommendations, and the application of
the app's command log (reviews, reactions, follows, comments, notifications) to
table snapshots, in batch or with Structured Streaming.

Layout:

* ``sources``   typed snapshot scans, landed catalogue documents, the event log,
                and versioned table output.
* ``functions`` column expressions shared by the operators (ordering, exact
                rounding, search patterns, URL rules, seeded shuffles).
* ``operators`` ``DataFrame -> DataFrame`` functions, one per question.
* ``plans``     runnable jobs taking ``(spark, path)``: they load the tables,
                call the operators and return or publish the result.
* ``streaming`` Structured Streaming versions of the stateful jobs.
"""

__version__ = "0.1.0"
