"""Column expressions and the per-page HTML reader.

* ``text``     numbers stored as text, white-space stripping, address splits,
               case- and padding-insensitive matching, years, flattened text
* ``numeric``  ratios and percentages that give NULL on a zero denominator,
               exact integer halving
* ``markup``   a forgiving element tree over the standard ``html.parser`` and
               simple selectors; runs per page inside Spark tasks
"""
