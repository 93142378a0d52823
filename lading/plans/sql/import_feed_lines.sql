SELECT ACT_ID, USER_NAME, START_TIME FROM ({dedup_first})
WHERE ACT_ID NOT IN (SELECT ACT_ID FROM activities_current)
