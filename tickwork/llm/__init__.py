"""Operations on training text at corpus scale: classifiers, searches, joins, formatting and mixing.

Every operator takes and returns DataFrames. Where text or vectors need numeric code, it runs in
Arrow batches inside Spark tasks; Spark partitions, shuffles and joins the rows.
"""
