"""quarry: everyday data-science jobs rebuilt as Spark DataFrame plans.

Subpackages:

* ``sources``   - table loading, raw-text repair, landing-folder listings.
* ``functions`` - reusable column expressions (binning, IPv4, text).
* ``operators`` - DataFrame-to-DataFrame building blocks (histograms,
  ordered-sequence windows, zero-filled calendars, top-k, data checks).
* ``plans``     - the domain jobs (loans, clinic, vending, packets, visits,
  books, price bars), each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
