-- File-name part of every recording path.
SELECT recfilename, coalesce(string_split(recfilename, '/')[-1], '') AS "fileName" FROM recordings
