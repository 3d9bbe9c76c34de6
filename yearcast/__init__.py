"""yearcast: profile labelled numeric text exports and fit least-squares models on Spark.

The library reads comma-separated lines of ``label,feature_1,...,feature_d``,
validates and types them with JVM-side column expressions, profiles the labels
and features, gathers the normal-equation moments in one distributed pass, solves
the small p x p system on the driver, and scores held-out rows with built-in
column expressions.  A streaming side keeps the same figures current over a feed
of newly labelled rows.

Subpackages:

* ``sources``   -- readers for line tables, plain text exports and the arrival feed
* ``functions`` -- ``Column`` builders (line validation, linear scoring, clamping)
* ``operators`` -- ``DataFrame -> DataFrame`` operators (parse, profile, moments,
  solve, evaluation, sketches, overlap)
* ``plans``     -- end-to-end jobs over a folder of tables
* ``streaming`` -- Structured Streaming jobs over the arrival feed
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
