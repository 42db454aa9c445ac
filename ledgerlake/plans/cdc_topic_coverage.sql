-- Expected change topics missing from the topic listing.
SELECT topic FROM (VALUES ('orcl.APPUSER.CUSTOMERS'), ('orcl.APPUSER.ACCOUNTS'), ('orcl.APPUSER.TRANSACTIONS'),
  ('orcl.APPUSER.BRANCHES'), ('orcl.APPUSER.MERCHANTS'), ('orcl.APPUSER.DEVICES'), ('orcl.APPUSER.GEOS'),
  ('orcl.APPUSER.LOGINS'), ('orcl.APPUSER.SANCTIONS'), ('orcl.APPUSER.ALERTS')) AS e(topic)
WHERE topic NOT IN (SELECT topic FROM broker_topics)
