-- An instant as the desk writes it.
strftime({{tokyo: $1}}, '%Y/%m/%d %H:%M:%S')
