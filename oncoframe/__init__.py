"""oncoframe: Spark jobs from raw patient risk-factor records to a served cancer-type classifier.

Subpackages: ``sources`` (readers, parsers, writers), ``operators`` (DataFrame
to DataFrame steps), ``functions`` (column expressions), ``models`` (training
and scoring), ``plans`` (one function per query or job) and ``streaming``.
"""
