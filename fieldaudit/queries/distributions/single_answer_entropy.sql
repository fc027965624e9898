-- uses: choice_entropy
SELECT * EXCLUDE (kind) FROM choice_entropy WHERE kind = 'code'
