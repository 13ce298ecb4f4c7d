SELECT label[1] AS type_code, label
FROM unnest([
    '0 Code Civil ICC', '1 Loi Quillot 3 ans', '2 Loi Quillot 6 ans', '3 Meublé', '4 Commercial',
    '5 Professionnel', '6 Loi de 48', '7 Bail de 6 ans', '8 Bail Mehaignerie 3 ans',
    '9 Bail Mehaignerie 8 ans', 'A Bail Mehaignerie 6 ans', 'B Bail Loi 06.07.89 3 ans',
    'C Bail Loi 06.07.89 6 ans', 'D Bail Loi 07.89 3 ans 1/6', 'E Bail comm. Dg Non Revisable',
    'F Bail SRU', 'G Bail Derog. (art L.145-5 cc)', 'H Code Civil IRL'
]) AS known(label)
