"""tessera: batch and streaming data jobs expressed as Spark DataFrame plans.

Subpackages:

* ``functions``  column expressions (tokenizers, formatting, parsing helpers)
* ``operators``  DataFrame-in / DataFrame-out transforms (counting, ranking,
  joins, count windows, running sums, time windows)
* ``sources``    readers and writers for text, compressed text, ORC,
  SequenceFile / MapFile archives, file listings and JDBC
* ``streaming``  Structured Streaming runners, replay-safe keyed sinks and
  stateful functions
* ``plans``      end-to-end jobs that read named tables from a folder and
  return their result as a DataFrame
* ``cli``        run one job from the command line or ``spark-submit``
"""

__version__ = "0.1.0"
