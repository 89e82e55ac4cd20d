-- An ID without one trailing account suffix.
CASE WHEN ends_with($1, 'AP') THEN left($1, -2) ELSE $1 END
