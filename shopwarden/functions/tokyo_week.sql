-- The Monday on or before an instant's Tokyo date.
date_trunc('week', {{tokyo: $1}})::DATE
