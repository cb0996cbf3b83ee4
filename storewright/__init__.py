"""storewright: a retail batch pipeline on Apache Spark.

Landing extracts and review-service responses become typed bronze frames,
type-2 silver histories with quality flags, and gold marts for sales,
customers, products, suppliers and reviews.  Everything is a DataFrame
function; writes go through small versioned table stores so reruns are safe.
"""

__version__ = "0.1.0"
