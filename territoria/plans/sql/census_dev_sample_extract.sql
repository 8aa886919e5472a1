SELECT * FROM dwellings
WHERE commune IN (SELECT code FROM communes WHERE type = 'commune-actuelle' AND region = '11')
