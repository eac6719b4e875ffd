"""Random forests with yardage distributions in their leaves, trained and scored as Spark jobs.

Storing each leaf's outcomes makes this a quantile regression forest (Meinshausen, JMLR 7, 2006).
"""
