"""App-log collection, daily-active-device tracking and document search on Spark.

``firstlight.plans`` contains the built-in jobs; the other packages provide their building blocks.
The optional ``llm`` subpackage is separate and prepares text corpora for training.
"""

__version__ = "0.1.0"
