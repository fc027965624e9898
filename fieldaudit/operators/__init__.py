"""Generic ``DataFrame -> DataFrame`` operators with no survey-specific logic.

Most take a ``by`` list of grouping columns and process all groups at once. Grouping columns must not be
null, null values are excluded from every statistic, and no operator requires a group to fit in one task.
"""
