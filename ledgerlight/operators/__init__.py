"""Reusable table operators, each a composition of DataFrame operations.

* ``cumulative``  running totals, cumulative sums and previous values that
                  stay balanced when one key holds most rows
* ``fill``        filling missing values from peers, first-of-group and
                  within-group numbering
* ``cells``       tables as addressed cells; grid alignment and diffs
* ``stats``       column profiles, Pearson/Spearman/Kendall matrices,
                  least-squares fits
* ``extract``     parse stored pages once per task and emit fields and records
* ``links``       follow next-page links for many starts at once
"""
